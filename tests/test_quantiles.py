"""Exact and approximate percentiles against NumPy on data the test builds."""

from __future__ import annotations

import numpy as np

from vitalwatch.operators.quantiles import approx_percentile, exact_percentile, exact_percentiles


def _numpy_cutoff(values, p):
    s = np.sort(np.asarray(values))
    pos = p * (len(s) - 1)
    k = int(np.floor(pos))
    if k + 1 >= len(s) or pos == k:
        return s[k]
    return s[k] + (pos - k) * (s[k + 1] - s[k])


def test_exact_percentile_small_and_large_groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    # Group sizes straddle the bounded-candidate threshold (2 * accuracy = 200 here), with ties.
    sizes = {"a": 1, "b": 2, "c": 5, "d": 21, "e": 199, "f": 201, "g": 1500, "h": 5000}
    for group, size in sizes.items():
        values = np.round(rng.normal(-0.5, 0.05, size), 3)
        rows += [(group, float(v)) for v in values]
    frame = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: (r["n"], r["cutoff"]) for r in exact_percentile(frame, "v", 0.05, ["g"], accuracy=100).collect()}
    for group, size in sizes.items():
        values = [v for g, v in rows if g == group]
        assert got[group][0] == size
        assert abs(got[group][1] - _numpy_cutoff(values, 0.05)) < 1e-12, group


def test_several_percentiles_without_sorting_the_values(spark):
    rng = np.random.default_rng(5)
    rows = [(group, float(v)) for group, size in {"a": 3, "b": 900, "c": 4000}.items() for v in rng.normal(size=size).round(2)]
    frame = spark.createDataFrame(rows, "g string, v double").repartition(5)
    wanted = {"least": 0.0, "p05": 0.05, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for found in (exact_percentiles(frame, "v", wanted, ["g"], accuracy=100), exact_percentile(frame, "v", 0.5, ["g"], accuracy=100)):
            assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for row in exact_percentiles(frame, "v", wanted, ["g"], accuracy=100).collect():
        values = [v for g, v in rows if g == row["g"]]
        assert row["n"] == len(values)
        assert all(abs(row[name] - _numpy_cutoff(values, p)) < 1e-12 for name, p in wanted.items()), row


def test_exact_percentile_without_groups(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=3000).round(2)
    frame = spark.createDataFrame([(float(v),) for v in values], "v double")
    row = exact_percentile(frame, "v", 0.05, accuracy=100).first()
    assert row["n"] == 3000
    assert abs(row["cutoff"] - _numpy_cutoff(values, 0.05)) < 1e-12


def test_approx_percentile_rank_error(spark):
    rng = np.random.default_rng(11)
    values = rng.normal(size=4000)
    frame = spark.createDataFrame([("x", float(v)) for v in values], "g string, v double")
    row = approx_percentile(frame, "v", 0.05, ["g"]).first()
    s = np.sort(values)
    rank = int(np.searchsorted(s, row["cutoff"])) + 1
    assert abs(rank - (1 + 0.05 * (len(s) - 1))) <= 0.01 * len(s) + 1
