"""Distributed isolation forest over window feature vectors (Liu, Ting and Zhou, 2008).

One model is fitted per batch of windows, pooling all patients, and used to score the same
batch.  The work is split so that nothing grows with the batch on one machine:

* **Scaling** - one global aggregate gives the count, means and population deviations of the
  five features; the z-scores are then plain column expressions with those literals.
* **Sampling** - each row gets a uniform pseudo-random number from ``xxhash64`` of the seed
  and its window key, so the draw depends on neither row order nor partitioning.  A pool of
  at most ``trees * 256`` rows with the smallest numbers is cut with a hash threshold and a
  bounded ``orderBy().limit()``; each tree then takes the ``psi`` pool rows with the smallest
  numbers of its own hash.  Every tree's sample is a uniform ``psi``-subset of the batch.
* **Fitting** - ``groupBy("tree").applyInPandas`` grows each tree from its <= 256 rows with a
  NumPy generator seeded by (seed, tree).  Nodes are numbered heap-style (children of ``i``
  are ``2i`` and ``2i + 1``), so a forest has at most ``trees * (2^(depth+1) - 1)`` nodes.
* **Scoring** - the node arrays (at most 100 x 511 entries) are shipped to the executors
  inside a vectorised ``pandas_udf`` that walks all trees level by level with NumPy, in
  place on the windows: no join and no shuffle.
* **Cutoff** - the scores are checkpointed to the shared checkpoint folder, and the exact
  interpolated 5th percentile is found with the bounded-memory operator of
  :mod:`vitalwatch.operators.quantiles`.  A window is flagged when its score is strictly
  below it.

Path length of a row in a tree is ``depth + c(leaf size)`` with ``c(1) = 0``, ``c(2) = 1`` and
``c(m) = 2(ln(m - 1) + 0.5772156649) - 2(m - 1)/m``; the score is ``-2^(-mean / c(psi))``.
"""

from __future__ import annotations

import dataclasses
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalwatch.operators.quantiles import percentile
from vitalwatch.operators.windows import WINDOW_METRICS_SQL
from vitalwatch.schema import FEATURES, WINDOW_KEY
from vitalwatch.session import materialize

Z_COLUMNS = ["z_hr", "z_glucose", "z_bp_systolic", "z_bp_diastolic", "z_spo2"]
EULER_GAMMA = 0.5772156649
MIN_ROWS = 5
DEFAULT_TREES = 100
DEFAULT_SEED = 42
MAX_SAMPLES = 256
CONTAMINATION = 0.05
ML_LABEL = "ML-Detected Pattern Anomaly"

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("split", T.DoubleType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path_length(m: int) -> float:
    """``c(m)``: mean path length of an unsuccessful search in a binary tree of ``m`` rows."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1) + EULER_GAMMA) - 2.0 * (m - 1) / m


# Features ------------------------------------------------------------------------------


def is_complete(features=FEATURES) -> Column:
    cond = F.lit(True)
    for name in features:
        cond = cond & F.col(name).isNotNull() & ~F.isnan(name)
    return cond


def complete_features(windows: DataFrame, features=FEATURES) -> DataFrame:
    """Windows with all five feature means present (NULL and NaN both count as missing)."""
    return windows.where(is_complete(features)).select(*WINDOW_KEY, *features)


@dataclasses.dataclass(frozen=True)
class FeatureStats:
    """Row count, means and population deviations of the features over complete rows."""

    n: int
    means: tuple
    deviations: tuple

    def z_columns(self, features=FEATURES) -> list[Column]:
        cols = []
        for name, z, mean, dev in zip(features, Z_COLUMNS, self.means, self.deviations):
            scale = dev if dev not in (None, 0.0) and not math.isnan(dev) else 1.0
            centre = mean if mean is not None else 0.0
            cols.append(((F.col(name) - F.lit(centre)) / F.lit(scale)).alias(z))
        return cols


def feature_stats(windows: DataFrame, features=FEATURES) -> FeatureStats:
    """One global aggregate over the complete rows: a single row comes back to the driver."""
    complete = windows.where(is_complete(features))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(name).alias(f"m{i}") for i, name in enumerate(features)]
    aggs += [F.stddev_pop(name).alias(f"s{i}") for i, name in enumerate(features)]
    row = complete.agg(*aggs).first()
    k = len(features)
    return FeatureStats(
        n=int(row["n"]),
        means=tuple(row[f"m{i}"] for i in range(k)),
        deviations=tuple(row[f"s{i}"] for i in range(k)),
    )


def standardize_features(windows: DataFrame, features=FEATURES, stats: FeatureStats | None = None) -> DataFrame:
    """Z-scores of the complete windows: ``(x - mean) / deviation`` (divide by 1 if it is 0)."""
    stats = stats or feature_stats(windows, features)
    return windows.where(is_complete(features)).select(*WINDOW_KEY, *stats.z_columns(features))


def min_rows_guard(windows: DataFrame, features=FEATURES, min_rows: int = MIN_ROWS) -> DataFrame:
    """One row: window rows, complete rows, and whether the model runs (>= ``min_rows``)."""
    return windows.agg(
        F.count(F.lit(1)).alias("window_rows"), F.count_if(is_complete(features)).alias("complete_rows")
    ).withColumn("model_runs", F.col("complete_rows") >= min_rows)


# Sampling and fitting ------------------------------------------------------------------


def _uniform(*parts: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the parts."""
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def _key_parts() -> list[Column]:
    return [F.col("patient_id"), F.coalesce(F.col("age_group"), F.lit("\u0000null")), F.col("window_start")]


@dataclasses.dataclass(frozen=True)
class ForestModel:
    """Node arrays of a fitted forest, indexed ``[tree, node]`` with heap numbering."""

    feature: np.ndarray
    split: np.ndarray
    leaf_path: np.ndarray
    max_depth: int
    psi: int

    @property
    def trees(self) -> int:
        return self.feature.shape[0]


def _fit_trees_udf(seed: int, max_depth: int, z_cols: list[str]):
    """The per-tree fitting function; self-contained so executors need not import this package."""

    def grow(x: np.ndarray, rng: np.random.Generator):
        stack = [(1, np.arange(x.shape[0]), 0)]
        while stack:
            node, rows, depth = stack.pop()
            size = len(rows)
            if depth >= max_depth or size <= 1:
                yield node, -1, 0.0, size, depth
                continue
            part = x[rows]
            low, high = part.min(axis=0), part.max(axis=0)
            varying = np.flatnonzero(high > low)
            if varying.size == 0:
                yield node, -1, 0.0, size, depth
                continue
            feature = int(varying[rng.integers(varying.size)])
            u = rng.random()
            split = float(low[feature] + (high[feature] - low[feature]) * (u if u > 0 else 0.5))
            yield node, feature, split, size, depth
            right = part[:, feature] >= split
            stack.append((2 * node + 1, rows[right], depth + 1))
            stack.append((2 * node, rows[~right], depth + 1))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["u", "rank"], kind="mergesort")
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        nodes = list(grow(pdf[z_cols].to_numpy(dtype=np.float64), rng))
        return pd.DataFrame(
            {
                "tree": tree,
                "node": [n[0] for n in nodes],
                "feature": [n[1] for n in nodes],
                "split": [n[2] for n in nodes],
                "size": [n[3] for n in nodes],
                "depth": [n[4] for n in nodes],
            }
        ).astype({"tree": "int32", "node": "int32", "feature": "int32", "size": "int32", "depth": "int32"})

    return fit


def sample_for_trees(
    scaled: DataFrame, n: int, trees: int = DEFAULT_TREES, seed: int = DEFAULT_SEED, max_samples: int = MAX_SAMPLES
) -> DataFrame:
    """Rows (tree, rank, u, z...) of each tree's sample of ``psi = min(max_samples, n)`` rows.

    Every row has a number for every tree, and a tree takes the rows with its ``psi`` smallest
    ones.  Numbers far above what that needs are dropped where the row is read, so about
    ``4 * psi`` rows a tree are shuffled and ranked, however many rows there are.
    """
    psi = min(max_samples, n)
    row = F.xxhash64(F.lit(seed), *_key_parts())
    numbers = F.transform(
        F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.struct(t.alias("tree"), _uniform(t, F.col("_row")).alias("u"))
    )
    low = F.filter(numbers, lambda x: x["u"] < F.lit(min(1.0, 4.0 * psi / n)))
    per_tree = scaled.withColumn("_row", row).withColumn("_draw", F.explode(low)).select("*", "_draw.tree", "_draw.u")
    order = Window.partitionBy("tree").orderBy("u", "patient_id", "age_group", "window_start")
    return (
        per_tree.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= psi)
        .select("tree", "rank", "u", *Z_COLUMNS)
    )


def fit_forest_nodes(
    scaled: DataFrame, n: int, trees: int = DEFAULT_TREES, seed: int = DEFAULT_SEED, max_samples: int = MAX_SAMPLES
) -> DataFrame:
    """The fitted forest as a DataFrame of nodes (tree, node, feature, split, size, depth)."""
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    samples = sample_for_trees(scaled, n, trees, seed, max_samples)
    return samples.groupBy("tree").applyInPandas(_fit_trees_udf(seed, max_depth, Z_COLUMNS), NODE_SCHEMA)


def model_from_nodes(nodes: pd.DataFrame, trees: int, psi: int) -> ForestModel:
    """Turn the node table (a bounded model, at most trees x 511 rows) into NumPy arrays."""
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    width = 2 ** (max_depth + 1)
    feature = np.full((trees, width), -1, dtype=np.int64)
    split = np.zeros((trees, width))
    leaf_path = np.zeros((trees, width))
    t = nodes["tree"].to_numpy()
    i = nodes["node"].to_numpy()
    feature[t, i] = nodes["feature"].to_numpy()
    split[t, i] = nodes["split"].to_numpy()
    leaf = nodes["feature"].to_numpy() < 0
    leaf_path[t[leaf], i[leaf]] = nodes["depth"].to_numpy()[leaf] + np.array(
        [average_path_length(int(s)) for s in nodes["size"].to_numpy()[leaf]]
    )
    return ForestModel(feature=feature, split=split, leaf_path=leaf_path, max_depth=max_depth, psi=psi)


def fit_forest(
    scaled: DataFrame, n: int, trees: int = DEFAULT_TREES, seed: int = DEFAULT_SEED, max_samples: int = MAX_SAMPLES
) -> ForestModel:
    nodes = fit_forest_nodes(scaled, n, trees, seed, max_samples).toPandas()
    return model_from_nodes(nodes, trees, min(max_samples, n))


def score_column(model: ForestModel, z_cols: list[Column]) -> Column:
    """A vectorised pandas UDF giving the model's score of the z-vector; NaN input gives 0.0.

    The closure carries only NumPy arrays (a bounded model), so executors need not import
    this package.
    """
    feature, split, leaf_path = model.feature, model.split, model.leaf_path
    max_depth, trees = model.max_depth, model.trees
    norm = average_path_length(model.psi)

    def walk(x: np.ndarray) -> np.ndarray:
        n = x.shape[0]
        idx = np.ones((trees, n), dtype=np.int64)
        tree_ix = np.arange(trees)[:, None]
        rows = np.arange(n)[None, :]
        for _ in range(max_depth):
            feat = feature[tree_ix, idx]
            inner = feat >= 0
            if not inner.any():
                break
            value = x[rows, np.where(inner, feat, 0)]
            right = value >= split[tree_ix, idx]
            idx = np.where(inner, 2 * idx + right, idx)
        mean_path = leaf_path[tree_ix, idx].sum(axis=0) / trees
        return -np.power(2.0, -mean_path / norm)

    @F.pandas_udf(T.DoubleType())
    def score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])
        ok = ~np.isnan(x).any(axis=1)
        out = np.zeros(x.shape[0])
        if ok.any():
            out[ok] = walk(x[ok])
        return pd.Series(out)

    return score(*z_cols)


# Detection -----------------------------------------------------------------------------


def score_windows(
    windows: DataFrame,
    trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    max_samples: int = MAX_SAMPLES,
    min_rows: int = MIN_ROWS,
    stats: FeatureStats | None = None,
    materialized: bool = False,
):
    """(windows with ``anomaly_score`` and ``_complete``, number of complete rows).

    Incomplete windows, and all windows of a batch with fewer than ``min_rows`` complete
    ones, get 0.0.  The statistics, the sampling and the scoring each read the windows, so
    they are written to the shared checkpoint folder first, and so are the scores, which the
    cutoff and the final rows read.  A caller whose windows are ``materialized`` (a persisted
    micro-batch) gets scores that are worked out again at each use, and nothing is written.
    """
    if not materialized:
        windows = materialize(windows, "forest-windows")
    stats = stats or feature_stats(windows)
    complete = is_complete()
    if stats.n < min_rows:
        return windows.withColumn("_complete", complete).withColumn("anomaly_score", F.lit(0.0)), stats.n
    z = stats.z_columns()
    scaled = windows.where(complete).select(*WINDOW_KEY, *z)
    model = fit_forest(scaled, stats.n, trees, seed, max_samples)
    scored = windows.withColumn("_complete", complete).withColumn(
        "anomaly_score", F.when(F.col("_complete"), score_column(model, z)).otherwise(F.lit(0.0))
    )
    return (scored if materialized else materialize(scored, "forest-scores")), stats.n


def detect_outliers(
    windows: DataFrame,
    trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    contamination: float = CONTAMINATION,
    max_samples: int = MAX_SAMPLES,
    min_rows: int = MIN_ROWS,
    materialized: bool = False,
) -> DataFrame:
    """Add ``is_ml_anomaly`` and ``anomaly_score`` to every window of the batch.

    Scores are computed in place (no join back); a window is flagged when it is complete and
    its score is strictly below the interpolated ``contamination`` percentile of the batch's
    scores.  Fewer than ``min_rows`` complete windows: every window gets false and 0.0.
    """
    scored, n = score_windows(windows, trees, seed, max_samples, min_rows, materialized=materialized)
    if n < min_rows:
        return scored.drop("_complete").withColumn("is_ml_anomaly", F.lit(False))
    _, cutoff = percentile(scored.where("_complete"), "anomaly_score", contamination)
    flag = F.col("_complete") & (F.col("anomaly_score") < F.lit(cutoff))
    return scored.withColumn("is_ml_anomaly", flag).drop("_complete")


def iforest_scores(windows: DataFrame, **kwargs) -> DataFrame:
    """Scores of the complete windows only (no rows if fewer than the minimum)."""
    scored, n = score_windows(windows, **kwargs)
    min_rows = kwargs.get("min_rows", MIN_ROWS)
    if n < min_rows:
        return scored.where(F.lit(False)).select(*WINDOW_KEY, "anomaly_score")
    return scored.where("_complete").select(*WINDOW_KEY, "anomaly_score")


def flag_scores(scores: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    """Add ``flagged``: score strictly below the interpolated percentile of all scores."""
    _, cutoff = percentile(scores, "anomaly_score", contamination)
    if cutoff is None:
        return scores.withColumn("flagged", F.lit(False))
    return scores.withColumn("flagged", F.col("anomaly_score") < F.lit(cutoff))


def attach_scores(windows: DataFrame, flagged_scores: DataFrame) -> DataFrame:
    """Left-join scored windows' verdicts onto all windows; unscored ones get false and 0.0.

    The age group is matched null-safely.  Prefer :func:`detect_outliers`, which scores in
    place and needs no join; this is for verdicts computed elsewhere.
    """
    s = flagged_scores.select(
        F.col("patient_id").alias("_p"),
        F.col("age_group").alias("_a"),
        F.col("window_start").alias("_w"),
        F.col("anomaly_score").alias("_score"),
        F.col("flagged").alias("_flag"),
    )
    joined = windows.join(
        s,
        windows.patient_id.eqNullSafe(s._p) & windows.age_group.eqNullSafe(s._a) & (windows.window_start == s._w),
        "left",
    )
    return joined.withColumn("is_ml_anomaly", F.coalesce("_flag", F.lit(False))).withColumn(
        "anomaly_score", F.coalesce("_score", F.lit(0.0))
    ).drop("_p", "_a", "_w", "_score", "_flag")


def _feature_sql():
    complete = f"""
SELECT patient_id, age_group, window_start, avg_hr, avg_glucose, avg_bp_systolic, avg_bp_diastolic, avg_spo2
FROM ({WINDOW_METRICS_SQL}) w
WHERE avg_hr IS NOT NULL AND avg_glucose IS NOT NULL AND avg_bp_systolic IS NOT NULL
  AND avg_bp_diastolic IS NOT NULL AND avg_spo2 IS NOT NULL
"""
    z = ", ".join(
        f"(c.{f} - s.m_{f}) / (CASE WHEN s.s_{f} = 0 THEN 1 ELSE s.s_{f} END) AS {zc}"
        for f, zc in zip(FEATURES, Z_COLUMNS)
    )
    stats = ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURES)
    standardize = f"""
WITH c AS ({complete}), s AS (SELECT {stats} FROM c)
SELECT c.patient_id, c.age_group, c.window_start, {z} FROM c CROSS JOIN s
"""
    guard = f"""
SELECT count(*) AS window_rows,
  count(*) FILTER (WHERE avg_hr IS NOT NULL AND avg_glucose IS NOT NULL AND avg_bp_systolic IS NOT NULL
    AND avg_bp_diastolic IS NOT NULL AND avg_spo2 IS NOT NULL) AS complete_rows,
  count(*) FILTER (WHERE avg_hr IS NOT NULL AND avg_glucose IS NOT NULL AND avg_bp_systolic IS NOT NULL
    AND avg_bp_diastolic IS NOT NULL AND avg_spo2 IS NOT NULL) >= 5 AS model_runs
FROM ({WINDOW_METRICS_SQL}) w
"""
    return complete, standardize, guard


# DuckDB statements of the feature matrix, its scaling and the guard (test oracles).
COMPLETE_FEATURES_SQL, STANDARDIZE_FEATURES_SQL, MIN_ROWS_GUARD_SQL = _feature_sql()
