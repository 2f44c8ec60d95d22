import pyarrow.parquet as pq
import pytest

from kneelab.operators.monitoring import outcome
from kneelab.plans import stream_jobs
from kneelab.sources.tables import TELEMETRY_STREAM, stream_path
from pyspark.sql import functions as F


@pytest.mark.parametrize("backwards", [False, True])
def test_no_event_is_lost_when_files_are_out_of_time_order(spark, odd, tmp_path, backwards):
    t = pq.read_table(f"{odd}/telemetry_stream.parquet")
    n = t.num_rows // 4 + 1
    parts = [t.slice(i * n, n) for i in range(4)]
    (tmp_path / "t").mkdir()
    for i, part in enumerate(reversed(parts) if backwards else parts):
        pq.write_table(part, tmp_path / "t" / f"{i}.parquet")
        if i % 2:  # a restart after every second file
            stream = stream_path(spark, str(tmp_path / "t"), TELEMETRY_STREAM, max_files=1)
            got = stream_jobs.land_events(spark, stream, str(tmp_path / "out"))
    assert got.count() == len(set(t["event_id"].to_pylist()))


def test_outcome_of_every_combination(spark):
    rows = [(True, True, "TP"), (True, False, "FP"), (True, None, "FP"), (False, True, "FN"), (False, False, "TN"),
            (False, None, "TN"), (None, True, None)]
    d = spark.createDataFrame(rows, "alert boolean, actual boolean, want string")
    assert d.where(~outcome(F.col("alert"), F.col("actual")).eqNullSafe(F.col("want"))).count() == 0
