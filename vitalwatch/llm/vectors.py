"""Nearest neighbours among embeddings by cross-polytope hashing.

A fast pseudo-random rotation (sign flips and Hadamard transforms) turns a unit vector; its hash is the
signed axis it then lies closest to.  A vector stands in one bucket of each table, a query looks into the
buckets of its several closest axes, and what it meets there is ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.llm.storage import written

#: Tables, and axes of each that a query looks into.  Over 50,000 random vectors this finds 99 % of the ten nearest.
TABLES, PROBES = 4, 40
#: The most vectors of a bucket that one task holds; larger buckets are dealt out by a hash of the id.
SLICE = 20_000

FOUND = "query_id long, vec_id long, score double"


def usable(vector: str | Column) -> Column:
    """Whether a vector is there, not zero, and free of null, infinite and undefined components."""
    v = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """The rows of ``x``, filled up to a power of two, turned by the table's pseudo-random rotation."""
    n = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, n - x.shape[1])))
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, n))
    for flip in signs:
        x, half = x * flip, 1
        while half < n:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
            half *= 2
    return x


def buckets(x: np.ndarray, probes: int) -> np.ndarray:
    """For each row, the numbers of its ``probes`` closest signed axes in each table."""
    out = []
    for table in range(TABLES):
        y = rotated(x, table)
        near = np.argsort(-np.concatenate([y, -y], axis=1), axis=1, kind="stable")[:, :probes]
        out.append(near + ((x.shape[1] * TABLES + table) << 24))
    return np.concatenate(out, axis=1)


def hashed(vectors: DataFrame, probes: int) -> DataFrame:
    """``vectors (vec_id, embedding)`` with a row for each bucket."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = batch.take(pa.array(np.flatnonzero(lengths == length)))
                names = buckets(matrix(own.column("embedding")), probes)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(list(names), pa.list_(pa.int64()))], names=["vec_id", "embedding", "buckets"])

    return vectors.mapInArrow(read, "vec_id long, embedding array<float>, buckets array<long>").select("vec_id", "embedding", F.explode("buckets").alias("bucket"))


def nearest_in_buckets(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest ids to each query within each slice of each bucket that both are in."""
    slices = rows.groupBy("bucket").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    rows = rows.join(slices, "bucket").withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices").cast("int")).drop("slices")
    queries = queries.join(slices, "bucket").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(queries):
            rows = rows.sort_by("vec_id")
            ids, x = rows.column("vec_id").to_numpy(), matrix(rows.column("embedding"))
            names, q = queries.column("vec_id").to_numpy(), matrix(queries.column("embedding"))
            norms = (x * x).sum(axis=1)
            first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))  # of the rows of each id
            for at in range(0, len(q), 256):
                part = q[at : at + 256]
                rough = norms - 2 * part @ x.T
                rough[names[at : at + 256, None] == ids] = np.inf
                closest = np.minimum.reduceat(rough, first, axis=1) if len(first) < len(ids) else rough
                last = np.partition(closest, min(k, len(first)) - 1, axis=1)[:, min(k, len(first)) - 1]
                for i in range(len(part)):
                    near = np.flatnonzero((rough[i] <= last[i] + 1e-9 * (1 + abs(last[i]))) & np.isfinite(rough[i]))
                    exact = np.sqrt(((x[near] - part[i]) ** 2).sum(axis=1))
                    order = np.lexsort((ids[near], exact))
                    order = order[np.sort(np.unique(ids[near[order]], return_index=True)[1])[:k]]
                    found.append((np.full(len(order), names[at + i]), ids[near[order]], exact[order]))
        columns = [np.concatenate([f[c] for f in found]) if found else [] for c in range(3)]
        return pa.table({name: pa.array(c, kind) for name, c, kind in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    return rows.groupBy("bucket", "slice").cogroup(queries.groupBy("bucket", "slice")).applyInArrow(search, FOUND)


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``vectors`` found for each of ``queries``.

    Both have ``(vec_id, embedding)``; a row never finds its own id.  ``score`` is the Euclidean distance in
    double precision, ties go to the smaller id, and of rows that repeat an id the closest counts.  Vectors that are
    null, zero or hold null or non-finite components, or have no id, take no part.  The buckets tell
    directions apart, so recall is highest where lengths are alike.  A query whose buckets hold fewer than
    ``k`` others is compared with all vectors.
    """
    vectors, queries = (x.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(F.col("vec_id").isNotNull() & usable("embedding")).distinct() for x in (vectors, queries))
    found = written(ranked(nearest_in_buckets(hashed(vectors, 1), hashed(queries, PROBES), k), k), "neighbours")
    done = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    everywhere = F.size("embedding").cast("long").alias("bucket")
    rest = queries.join(done, "vec_id", "left_anti").select("vec_id", "embedding", everywhere)
    found = found.unionByName(ranked(nearest_in_buckets(vectors.select("vec_id", "embedding", everywhere), rest, k), k)) if rest.limit(1).count() else found
    return ranked(found.drop("rank"), k).select("query_id", "rank", "vec_id", "score")
