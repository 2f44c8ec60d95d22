"""Exact quantiles from a sketch bracket: equal to NumPy's linear percentiles on large, tied and tiny groups."""

import numpy as np
import pytest

from kneelab.functions.quantiles import exact_quantiles

PS = [0.25, 0.5, 0.75, 0.99]
NAMES = ["q25", "q50", "q75", "q99"]


def test_matches_numpy_on_large_tied_and_tiny_groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    big = rng.lognormal(2.0, 0.7, 40000)
    rows += [("big", float(x)) for x in big]
    tied = np.concatenate([np.full(9000, 5.0), rng.normal(5.0, 1.0, 1000).round(1)])
    rows += [("tied", float(x)) for x in tied]
    rows += [("one", 2.5)]
    rows += [("two", 1.0), ("two", 4.0)]
    rows += [("nulls", None), ("nulls", 3.0), ("nulls", None), ("nulls", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    # a coarse sketch keeps the bracket small relative to the group, so the band logic is exercised
    got = exact_quantiles(df, ["g"], "v", PS, NAMES, accuracy=200).toPandas().set_index("g")
    groups = {"big": big, "tied": tied, "one": np.array([2.5]), "two": np.array([1.0, 4.0]),
              "nulls": np.array([3.0, 7.0])}
    assert set(got.index) == set(groups)
    for g, vals in groups.items():
        assert got.loc[g, "n"] == len(vals)
        for p, name in zip(PS, NAMES):
            assert got.loc[g, name] == pytest.approx(float(np.percentile(vals, 100 * p)), rel=1e-12, abs=1e-12)
