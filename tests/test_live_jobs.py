"""Jobs over live telemetry that have no standalone SQL: sketches, regimes and retrained models."""

import os
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest

from kneelab.operators import rollup
from kneelab.plans import anomaly_jobs, refresh_jobs
from kneelab.sources import model_store
from kneelab.sources.tables import read_table
from pyspark.sql import functions as F


def test_quantiles_of_merged_hours_stay_within_one_percent(spark):
    rng = np.random.default_rng(0)
    start = datetime(2026, 3, 1)  # a Sunday
    values = np.concatenate([rng.lognormal(3, 1, 40_000).round(1), np.full(20_000, 7.0)])
    at = [start + timedelta(seconds=int(s)) for s in rng.integers(0, 3 * 86_400, len(values))]
    d = spark.createDataFrame([(1, t, float(v)) for t, v in zip(at, values)], "service_id long, event_time timestamp, latency_ms double")
    ps = {"low": 0.05, "p50": 0.5, "p99": 0.99}
    got = rollup.period_quantiles(rollup.hourly_sketches(d), ps).collect()
    weeks = {r.period_start: r.events for r in got if r.period == "week"}
    assert set(weeks) == {datetime(2026, 2, 23), datetime(2026, 3, 2)} and sum(weeks.values()) == len(values)
    length = {"hour": timedelta(hours=1), "day": timedelta(days=1), "week": timedelta(days=7)}
    at = np.array(at)
    for r in got:
        own = values[(at >= r.period_start) & (at < r.period_start + length[r.period])]
        assert r.events == len(own)
        for name, p in ps.items():
            assert (own < r[name]).mean() <= p + 0.01 and (own <= r[name]).mean() >= p - 0.01


def test_events_join_the_nearest_stored_regime(spark):
    runs = spark.createDataFrame([(1, c, float(10 * c + d), 50.0 - 10 * c, 5.0) for c in range(3) for d in (-1, 1)],
                                 "service_id long, cluster int, avg_latency_ms double, throughput double, cpu_smooth double")
    model = anomaly_jobs.regime_model(runs)
    assert model.first()["centres"] == [[0.0, 50.0, 5.0], [10.0, 40.0, 5.0], [20.0, 30.0, 5.0]]
    # the CPU was constant in the runs, so it decides nothing; the last event lies halfway between two centres
    events = spark.createDataFrame([(1, 1.0, 49.0, 99.0), (1, 19.0, 30.0, 0.0), (1, 5.0, 45.0, 5.0), (2, 1.0, 1.0, 1.0)],
                                   "service_id long, latency_ms double, throughput double, cpu_pct double")
    got = anomaly_jobs.nearest_regime(events, model, ["latency_ms", "throughput", "cpu_pct"]).orderBy("latency_ms").collect()
    assert [r.regime for r in got] == [0, 0, 2]


def pairwise_auc(y, p):
    a, b = p[y == 1][:, None], p[y == 0][None]
    return ((a > b) + 0.5 * (a == b)).mean() if a.size and b.size else None


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    tables, store = f"{os.environ['TEST_DATA_DIR']}/sf0.01", str(tmp_path_factory.mktemp("models"))
    return tables, store, refresh_jobs.model_refresh(spark, tables, store).toPandas()


def test_refreshed_models_rank_later_events(spark, refreshed):
    tables, store, got = refreshed
    n = duckdb.sql(f"""SELECT service_id, count(*) AS n FROM (SELECT DISTINCT ON (event_id) * FROM '{tables}/telemetry_stream.parquet')
                       WHERE cpu_pct != 0 AND NOT isnan(latency_ms) GROUP BY 1""").df().set_index("service_id")["n"]
    got = got.set_index("service_id")
    assert (got["n_train"] == (n[got.index] * 4) // 5).all() and (got["n_train"] + got["n_test"] == n[got.index]).all()
    assert (got.loc[got["test_breaches"] >= 5, "new_auc"] >= 0.9).all()
    assert (got["promoted"] == (got["new_auc"] > got["stored_auc"])).all()

    # the models in force: new ones where promoted, the stored ones elsewhere
    now = model_store.current_models(spark, store).toPandas().set_index(["service_id", "feature_set"])
    stored = read_table(spark, tables, "breach_models").toPandas().set_index(["service_id", "feature_set"])
    assert set(now.index) == set(stored.index) and not now.index.duplicated().any()
    changed = {s for s, f in now.index if f == "B" and now.loc[(s, f), "intercept"] != stored.loc[(s, f), "intercept"]}
    assert changed == set(got.index[got["promoted"]])

    # the AUC of both models, event by event pair
    service = int(got["test_breaches"].idxmax())
    events = refresh_jobs.live_features(spark, tables, read_table(spark, tables, "breach_models").where("feature_set = 'B'"))
    test = refresh_jobs.earlier_and_later(events.where(F.col("service_id") == service)).where("split = 'test'").toPandas()
    for name, models in (("stored_auc", stored), ("new_auc", now)):
        if name == "new_auc" and service not in changed:
            continue
        m = models.loc[(service, "B")]
        sd = np.where(np.array(m["scaler_sd"]) == 0, 1, m["scaler_sd"])
        z = (test[list(m["feature_names"])].to_numpy(float) - np.array(m["scaler_mean"])) / sd
        assert got.loc[service, name] == pytest.approx(pairwise_auc(test["label"].to_numpy(), z @ np.array(m["coefficients"])), abs=1e-6)


def test_a_failed_refresh_leaves_the_models_in_force(spark, refreshed, tmp_path):
    tables, _, _ = refreshed
    store = str(tmp_path / "store")
    assert model_store.newest_version(spark, store) is None
    models = read_table(spark, tables, "breach_models")
    first = model_store.publish(models, store)
    broken = models.withColumn("intercept", F.raise_error(F.lit("lost")).cast("double"))
    with pytest.raises(Exception, match="lost"):
        model_store.publish(broken, store)
    assert model_store.newest_version(spark, store) == first and model_store.current_models(spark, store).count() == models.count()
    assert model_store.publish(models, store) == model_store.newest_version(spark, store) > first
