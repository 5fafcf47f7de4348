"""Exact and approximate percentiles, per group, without holding a group in one buffer.

Spark's ``percentile`` is exact but keeps every distinct value of a group in one
aggregation buffer.  ``exact_percentile`` gets the same linearly interpolated value in
bounded memory per row group:

1. one aggregate per group gives the count ``n`` and two ``percentile_approx`` bounds placed
   four rank-error margins either side of the target.  ``percentile_approx`` guarantees a
   rank error of at most ``n / accuracy``, so for ``n > 2 * accuracy`` the two order
   statistics needed are known to lie between the bounds; a smaller group simply uses its
   minimum and maximum, i.e. all of its (at most ``2 * accuracy``) rows;
2. the bounds, a short row per group, go to every task, and a second pass counts the values
   below the lower bound and keeps only the candidates between the bounds, about
   ``8 n / accuracy`` rows per group.  So the values themselves are never sorted or sent around;
3. the distinct candidates are counted and put in order per group, and the two order
   statistics are picked out.

With the default accuracy that is 0.08% of a group's rows in the ranking step, instead of all
of them.  ``exact_percentiles`` finds several percentiles in the same two passes.  The linear interpolation is ``s[k] + (p(n-1) - k) * (s[k+1] - s[k])`` with
``k = floor(p(n-1))``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def _group_cols(group_cols) -> list[str]:
    return list(group_cols or [])


def exact_percentile(
    values: DataFrame,
    value_col: str,
    p: float,
    group_cols=None,
    accuracy: int = DEFAULT_ACCURACY,
    out: str = "cutoff",
    count_out: str = "n",
) -> DataFrame:
    """Per group: ``count_out`` rows and the interpolated ``p`` percentile ``out``.

    ``values`` holds the group columns and a non-NULL double ``value_col``.  Groups with no
    rows give no output row.  Without groups, see :func:`percentile`.
    """
    keys = _group_cols(group_cols)
    if not keys:
        found = percentile(values, value_col, p, accuracy)
        rows = [found] if found[0] else []
        return values.sparkSession.createDataFrame(rows, f"{count_out} bigint, {out} double")
    return exact_percentiles(values, value_col, {out: p}, keys, accuracy, count_out)


def exact_percentiles(
    values: DataFrame,
    value_col: str,
    wanted: dict[str, float],
    group_cols: list[str],
    accuracy: int = DEFAULT_ACCURACY,
    count_out: str = "n",
) -> DataFrame:
    """Per group: ``count_out`` rows and, for each ``name: p`` of ``wanted``, the interpolated ``p`` percentile."""
    keys = _group_cols(group_cols)
    margin = 4.0 / accuracy
    v = F.col(value_col)
    ends = {name: (max(0.0, p - margin), min(1.0, p + margin)) for name, p in wanted.items()}
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        F.percentile_approx(v, F.array(*[F.lit(q) for pair in ends.values() for q in pair]), accuracy).alias("_q"),
    )
    small = F.col("_n") <= 2 * accuracy
    bounds = []
    for i, (name, (low_q, high_q)) in enumerate(ends.items()):
        low = F.when(small | F.lit(low_q <= 0), F.col("_min")).otherwise(F.col("_q")[2 * i])
        high = F.when(small | F.lit(high_q >= 1), F.col("_max")).otherwise(F.col("_q")[2 * i + 1])
        bounds.append(F.struct(F.lit(name).alias("_name"), low.alias("_lo"), high.alias("_hi")))
    targets = stats.select(*keys, "_n", F.inline(F.array(*bounds)))

    # Equal values are counted together, and so are all below the lower bound, as NULL, which comes first.
    near = values.join(F.broadcast(targets), keys).where(v <= F.col("_hi"))
    candidate = F.when(v >= F.col("_lo"), v).alias("_v")
    counted = near.groupBy(*keys, "_n", "_name", candidate).agg(F.count(F.lit(1)).alias("_rows"))
    order = Window.partitionBy(*keys, "_name").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_last", F.sum("_rows").over(order) - 1)

    position = {name: F.lit(p) * (F.col("_n") - 1) for name, p in wanted.items()}
    picked = []
    for i, (name, at) in enumerate(position.items()):
        for label, rank in ((f"_a{i}", F.floor(at)), (f"_b{i}", F.floor(at) + 1)):
            reached = (F.col("_name") == name) & (F.col("_last") >= rank)
            picked.append(F.min(F.when(reached, F.col("_v"))).alias(label))
    result = ranked.groupBy(*keys, "_n").agg(*picked)
    found = []
    for i, (name, at) in enumerate(position.items()):
        a, b, frac = F.col(f"_a{i}"), F.col(f"_b{i}"), at - F.floor(at)
        found.append(F.when(b.isNull() | (frac == 0), a).otherwise(a + frac * (b - a)).alias(name))
    return result.select(*keys, F.col("_n").alias(count_out), *found)


def approx_percentile(
    values: DataFrame,
    value_col: str,
    p: float,
    group_cols=None,
    accuracy: int = DEFAULT_ACCURACY,
    out: str = "cutoff",
    count_out: str = "n",
) -> DataFrame:
    """Per group: exact row count and a ``percentile_approx`` value (rank error <= n/accuracy)."""
    keys = _group_cols(group_cols)
    return values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_out),
        F.percentile_approx(F.col(value_col), F.lit(p), accuracy).alias(out),
    )


def percentile(values: DataFrame, value_col: str, p: float, accuracy: int = DEFAULT_ACCURACY) -> tuple[int, float | None]:
    """The number of values of a whole frame and their interpolated ``p`` percentile; None without values.

    Approximate percentiles narrow the range that must hold the two order statistics, an
    aggregate at a time, until at most ``accuracy`` values lie inside it.  Only those are
    counted one by one, and the Spark driver picks from the counts.
    """
    v = F.col(value_col)
    n, low, high = values.agg(F.count(v), F.min(v), F.max(v)).first()
    if n == 0:
        return 0, None
    position = p * (n - 1)
    k = math.floor(position)
    below, left, inside = 0, n, n
    while inside > accuracy:
        ends = [(k - below) / left - 2 / accuracy, (k + 2 - below) / left + 2 / accuracy]
        bounds = F.percentile_approx(v, F.array(*[F.lit(min(max(q, 0.0), 1.0)) for q in ends]), accuracy)
        low, high = values.where(v.between(low, high)).agg(bounds).first()[0]
        below, left, inside = values.agg(
            F.count_if(v < low), F.count_if(v.between(low, high)), F.count_if((v > low) & (v < high))
        ).first()
    counts = sorted(values.where(v.between(low, high)).groupBy(v.alias("value")).agg(F.count(v).alias("rows")).collect())
    last = below - 1 + np.cumsum([row["rows"] for row in counts])
    a, b = (counts[int(np.searchsorted(last, min(rank, n - 1)))]["value"] for rank in (k, k + 1))
    return n, a + (position - k) * (b - a)
