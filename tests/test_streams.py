"""Streaming jobs: a stopped and restarted query gives the same table as one run over all input.

Each test cuts a table into several files, feeds the first files to a stream,
stops, adds the rest and restarts on the same checkpoint. Later files also
repeat a few rows of earlier ones, as a redelivering source would.
"""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kneelab.plans import log_jobs, stream_jobs
from kneelab.sources.tables import INFERENCE_LOG, LOAD_RUNS, TELEMETRY_STREAM, stream_path

from compare import assert_frames_match, duck


def split_table(src: str, dest: Path, order: str, parts: int = 4, repeat: int = 5) -> list:
    """Write ``src`` sorted by ``order`` as ``parts`` files; each later file repeats rows of the one before."""
    t = pq.read_table(src).sort_by(order)
    n = t.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [t.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    files = []
    for i, chunk in enumerate(chunks):
        if i > 0 and repeat:
            chunk = pa.concat_tables([chunk, chunks[i - 1].slice(max(0, chunks[i - 1].num_rows - repeat))])
        f = dest / f"part-{i:03d}.parquet"
        files.append((f, chunk))
    return files


def feed(files, upto: int) -> None:
    for f, chunk in files[:upto]:
        if not f.exists():
            f.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(chunk, f)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def test_dedup_sink_restart_keeps_every_event_once(spark, sf001, tmp_path, root):
    src = tmp_path / "telemetry"
    files = split_table(f"{sf001}/telemetry_stream.parquet", src, "arrival_time")
    feed(files, 2)
    stream_jobs.land_events(spark, stream_path(spark, str(src), TELEMETRY_STREAM), root)
    feed(files, len(files))
    got = stream_jobs.land_events(spark, stream_path(spark, str(src), TELEMETRY_STREAM), root)
    expected = duck(sf001, "SELECT DISTINCT * FROM telemetry_stream")
    assert got.count() == got.select("event_id").distinct().count()
    assert_frames_match(got, expected, ["event_id"])


def test_curve_upsert_restart_equals_batch_curve(spark, odd, tmp_path, root):
    src = tmp_path / "runs"
    files = split_table(f"{odd}/load_runs.parquet", src, "wall_clock_time", parts=5)
    feed(files, 1)
    first = stream_jobs.upsert_curve_stream(spark, stream_path(spark, str(src), LOAD_RUNS), root).toPandas()
    feed(files, 3)
    stream_jobs.upsert_curve_stream(spark, stream_path(spark, str(src), LOAD_RUNS), root)
    feed(files, len(files))
    got = stream_jobs.upsert_curve_stream(spark, stream_path(spark, str(src), LOAD_RUNS), root)
    sql = (Path(stream_jobs.__file__).with_name("sql") / "curve_upsert.sql").read_text()
    assert_frames_match(got, duck(odd, sql), ["service_id", "batch_size"])
    # points touched only by the first file are still present after the later merges
    keys = set(zip(got.toPandas()["service_id"], got.toPandas()["batch_size"]))
    assert set(zip(first["service_id"], first["batch_size"])) <= keys


def test_session_summary_restart_counts_each_record_once(spark, odd, tmp_path, root):
    src = tmp_path / "log"
    files = split_table(f"{odd}/inference_log.parquet", src, "logged_at", parts=3)
    feed(files, 1)
    log_jobs.summarise_sessions(spark, stream_path(spark, str(src), INFERENCE_LOG), root)
    feed(files, len(files))
    got = log_jobs.summarise_sessions(spark, stream_path(spark, str(src), INFERENCE_LOG), root)
    assert_frames_match(got, log_jobs.session_quality(spark, odd).toPandas(), ["session_id"])


def test_session_log_is_nested_json_with_markers_apart(spark, sf001, tmp_path):
    root = str(tmp_path / "monitor")
    scored = stream_jobs.land_scored_events(spark, sf001, root)
    log = stream_jobs.write_session_log(spark, scored, root)
    events_dir = Path(root) / "log" / "events"
    markers_dir = Path(root) / "log" / "markers"
    line = next(ln for f in sorted(events_dir.glob("part-*.json")) for ln in f.read_text().splitlines())
    rec = json.loads(line)
    assert {"session_id", "run_index", "features", "model_output", "ground_truth"} <= set(rec)
    assert isinstance(rec["features"], dict) and "breach_probability" in rec["model_output"]
    marker_types = {json.loads(ln)["log_type"] for f in markers_dir.glob("part-*.json")
                    for ln in f.read_text().splitlines()}
    assert marker_types == {"SESSION_START", "SESSION_END"}
    pdf = log.toPandas()
    ev = pdf[pdf["log_type"] == "INFERENCE_EVENT"]
    # run_index is 0..n-1 within every session, and the end marker carries n
    for sid, g in ev.groupby("session_id"):
        assert sorted(g["run_index"]) == list(range(len(g)))
    ends = pdf[pdf["log_type"] == "SESSION_END"].set_index("session_id")["total_events"]
    assert (ev.groupby("session_id").size() == ends.loc[ev["session_id"].unique()]).all()


def counting_reads(spark, df):
    """``df``, and an accumulator that counts the rows each time any plan reads them."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    return df.mapInArrow(count, df.schema), seen


def test_session_log_reads_the_landed_events_twice_at_most(spark, sf001, tmp_path):
    root = str(tmp_path / "monitor")
    scored = stream_jobs.land_scored_events(spark, sf001, root)
    counted, seen = counting_reads(spark, scored)
    stream_jobs.write_session_log(spark, counted, root)
    assert scored.count() <= seen.value <= 2 * scored.count()


def test_session_log_reads_its_hourly_table_three_times_at_most(spark, sf001, tmp_path, monkeypatch):
    scored = stream_jobs.land_scored_events(spark, sf001, str(tmp_path / "monitor"))
    tables, write = [], stream_jobs.materialize

    def materialize(*args):
        table = write(*args)
        counted, seen = counting_reads(spark, table)
        tables.append((table, seen))
        return counted

    monkeypatch.setattr(stream_jobs, "materialize", materialize)
    stream_jobs.write_session_log(spark, scored, str(tmp_path / "log"))
    [(hours, seen)] = tables
    assert 0 < seen.value <= 3 * hours.count()


def test_session_log_numbers_busy_hours_in_shorter_blocks(spark, sf001, tmp_path):
    scored = stream_jobs.land_scored_events(spark, sf001, str(tmp_path / "monitor"))
    # made up for the test: all events of a service within one hour, some at the same second
    packed = scored.withColumns({
        "day": F.lit("2026-02-02").cast("date"), "session_id": F.concat(F.lit("svc-"), F.col("service_id").cast("string")),
        "logged_at": F.timestamp_seconds(F.unix_date(F.col("day")) * 86_400 + F.pmod("event_id", F.lit(7)) * 500)})
    assert packed.groupBy("session_id").count().where("count > 6").count() > 1
    logs = [stream_jobs.write_session_log(spark, packed, str(tmp_path / f"{n}"), block_rows=n)
            .select("session_id", "log_type", "run_index", "event_id", "total_events") for n in (3, 1_000_000)]
    assert logs[0].count() == logs[1].count() > 0
    assert logs[0].exceptAll(logs[1]).isEmpty()


def test_log_times_keep_their_microseconds(spark, sf001, tmp_path):
    scored = stream_jobs.land_scored_events(spark, sf001, str(tmp_path / "monitor"))
    # made up for the test: times before and after 1970, down to the microsecond
    micros = F.pmod("event_id", F.lit(97)) * 31_234_567_891_234 - 1_500_000_000_000_001
    log = stream_jobs.write_session_log(spark, scored.withColumn("logged_at", F.timestamp_micros(micros)), str(tmp_path / "log"))
    events = log.where("log_type = 'INFERENCE_EVENT'")
    assert events.count() == events.where(F.unix_micros("logged_at") == micros).count() > 0


def test_events_without_a_time_are_counted_in_markers_but_not_numbered(spark, sf001, tmp_path):
    scored = stream_jobs.land_scored_events(spark, sf001, str(tmp_path / "monitor"))
    one = scored.where("service_id = 1 AND model_output.breach_probability IS NOT NULL").limit(5).localCheckpoint()
    lost = one.withColumns({c: F.lit(None).cast(one.schema[c].dataType) for c in ("session_id", "logged_at", "day")})
    log = stream_jobs.write_session_log(spark, lost, str(tmp_path / "lost")).collect()
    assert sorted((r.log_type, r.service_id, r.day, r.total_events) for r in log) == [
        ("SESSION_END", 1, None, 5), ("SESSION_START", 1, None, None)]
