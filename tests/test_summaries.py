"""Jobs assembled from other jobs: each must agree with its parts."""

from kneelab.plans import curve_jobs, summary_jobs


def test_zone_members_group_the_component_classes(spark, sf001):
    parts = {
        "bottleneck": (curve_jobs.bottleneck_verdicts(spark, sf001), "bottleneck_type"),
        "zone": (curve_jobs.growth_zones(spark, sf001), "zone"),
        "risk": (curve_jobs.risk_index(spark, sf001), "band"),
        "resource": (curve_jobs.resource_saturation(spark, sf001), "dominant"),
    }
    want = {}
    for kind, (df, col) in parts.items():
        for r in df.select("service_id", "batch_size", col).collect():
            want.setdefault((r["service_id"], kind, r[col]), []).append(r["batch_size"])
    got = {(r["service_id"], r["kind"], r["class"]): (r["n"], list(r["batches"]))
           for r in curve_jobs.zone_members(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, sizes in want.items():
        assert got[key] == (len(sizes), sorted(sizes))


def test_text_digest_lines_follow_the_dashboard(spark, sf001):
    dash = summary_jobs.dashboard_summary(spark, sf001).toPandas()
    for r in summary_jobs.text_digest(spark, sf001).collect():
        pts = dash[dash.service_id == r["service_id"]].sort_values("batch_size")
        assert r["n_points"] == len(pts) == len(r["lines"])
        for line, (_, p) in zip(r["lines"], pts.iterrows()):
            assert str(p["batch_size"]) in line
            assert line.endswith("[breaching]" if p["breach_rate_pct"] > 0 else "[safe]")
