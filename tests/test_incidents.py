"""Incidents, error-budget burn and time intervals against plain loops, with a hot service and tiny blocks."""

import random
from datetime import datetime, timedelta

import pytest

from kneelab.functions import intervals, series
from kneelab.operators import incidents
from pyspark.sql import functions as F

T0 = datetime(2026, 3, 2, 10)


@pytest.fixture(scope="module")
def events(spark):
    """Two thirds of all events belong to one service, within one hour; many share an instant."""
    rng = random.Random(8)
    rows = [(i, 1 if i % 3 else rng.randrange(2, 5), T0 + timedelta(seconds=rng.randrange(3000)), rng.random() < 0.6) for i in range(3000)]
    rows += [(3000 + i, 9, T0 + timedelta(minutes=7 * i), True) for i in range(200)]  # one incident over 23 hours
    rng.shuffle(rows)
    d = spark.createDataFrame(rows, "event_id long, service_id long, event_time timestamp, breach boolean")
    return rows, d.withColumns({"latency_ms": F.col("event_id") % 50 + 0.5, "alert": F.col("breach") & (F.col("event_id") % 7 == 0)})


def test_a_busy_hour_is_cut_into_blocks(events):
    d = events[1]
    blocks = d.withColumn("b", series.sized_block(d, ["service_id"], "event_time", 100)).groupBy("service_id", "b").count()
    assert blocks.where("service_id = 1").count() > 10 and blocks.agg(F.max("count")).first()[0] < 250


@pytest.mark.parametrize("block_rows", [100, 1_000_000])
def test_incidents_across_blocks(events, block_rows):
    rows, d = events
    expected, last = {}, {}
    for i, service, at, breach in sorted(rows, key=lambda r: (r[2], r[0])):
        if not breach:
            last[service] = None
            continue
        if last.get(service) is None:
            last[service] = i
            expected[i] = [service, at, at, 0, 0.0, None]
        x = expected[last[service]]
        x[2], x[3], x[4] = at, x[3] + 1, max(x[4], i % 50 + 0.5)
        x[5] = x[5] or (at if i % 7 == 0 else None)
    got = incidents.breach_incidents(d, block_rows=block_rows).collect()
    assert {r.first_event_id: [r.service_id, r.started_at, r.ended_at, r.events, r.peak_latency_ms, r.first_alert_at] for r in got} == expected
    assert {r.first_event_id for r in got if r.ongoing} == {i for i in last.values() if i is not None}
    assert all(r.detected == (r.first_alert_at is not None) for r in got)
    assert max(r.events for r in got) == 200


@pytest.mark.parametrize("block_rows", [100, 1_000_000])
def test_burn_over_the_last_hours(spark, events, block_rows):
    rows, d = events
    budgets = spark.createDataFrame([(1, 0.5), (2, 0.0), (9, 0.9)], "service_id long, error_budget double")
    got = incidents.budget_burn(d, budgets, block_rows=block_rows).collect()
    assert len(got) == len(rows)
    by_service = {}
    for r in rows:
        by_service.setdefault(r[1], []).append(r)
    for r in got[::7]:
        for h in (1, 6):
            near = [x[3] for x in by_service[r.service_id] if r.event_time - timedelta(hours=h) < x[2] <= r.event_time]
            assert (r[f"events_{h}h"], r[f"breaches_{h}h"]) == (len(near), sum(near))
            budget = {1: 0.5, 9: 0.9}.get(r.service_id)
            assert r[f"burn_{h}h"] == (budget and pytest.approx(sum(near) / len(near) / budget))
        assert r.alert == bool(r.burn_1h and r.burn_1h > 1 and r.burn_6h > 1)


def test_sessions_and_events_inside_them(spark):
    rng = random.Random(1)
    runs = [("h1" if rng.random() < 0.8 else "h2", rng.choice("ab"), T0 + timedelta(minutes=10 * rng.randrange(600))) for _ in range(300)]
    runs += [("h3", "a", T0), ("h3", "a", T0 + timedelta(minutes=30)), ("h3", "a", T0 + timedelta(minutes=60, seconds=1))]
    tests = []
    for host, build in {r[:2] for r in runs}:
        times = sorted(t for h, b, t in runs if (h, b) == (host, build))
        starts = [t for p, t in zip([None, *times], times) if p is None or t - p > timedelta(minutes=30)]
        tests += [(host, build, a, max(t for t in times if t < b)) for a, b in zip(starts, [*starts[1:], datetime.max])]
    found = intervals.sessions(spark.createDataFrame(runs, "host string, build string, at timestamp"), ["host", "build"], "at", 1800)
    assert sorted(map(tuple, found.collect())) == sorted(tests)

    live = [(i, rng.choice(["h1", "h2", "h3", "h4"]), T0 + timedelta(minutes=5 * rng.randrange(-10, 1300))) for i in range(2000)]
    marked = intervals.mark_inside(spark.createDataFrame(live, "id long, host string, t timestamp"), found, ["host"], "t", "tested")
    got = {r.id: r.tested for r in marked.collect()}
    assert got == {i: any(h == host and a <= t <= b for h, _, a, b in tests) for i, host, t in live}
    assert 0 < sum(got.values()) < len(got) == len(live)
