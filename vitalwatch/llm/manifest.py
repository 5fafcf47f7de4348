"""A manifest that proves which rows a dataset holds: a hash tree over every source, and one over the sources.

Each row is a leaf.  Runs of three nodes are hashed into their parent until one is left.  Nodes are stored by
content: a record names the digest of a subtree and lists the digests at its lower edge, a few levels below.
To prove rows, requests descend from the root through these records by the digits of a row's rank, collect
the nodes that they pass by, and turn the path around.  Rows with a common path descend together, so no
record is asked for more often than it has children, and no task holds more than one record's rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalwatch.llm.storage import written

#: Children of a node, and levels of a record.
FAN, HEIGHT = 3, 5
RECORD = FAN**HEIGHT

NODE = "tree string, total long, rank long, digest binary"


def tree_name(source: str) -> Column:
    """A source's name as a tree: null comes first, then the others in the order of their bytes."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("-"))


def digest_of(*values: str | Column) -> Column:
    """The SHA-256, in hexadecimal, of values spelled with their lengths; null is ``-``."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in values]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def parent(children: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(children).hex().encode()).digest()


def levels(lower: list[bytes], height: int) -> list[list[bytes]]:
    """The nodes of a subtree, level by level from its lower edge to its top."""
    out = [lower]
    for _ in range(height):
        out.append([parent(out[-1][i : i + FAN]) for i in range(0, len(out[-1]), FAN)])
    return out


def depth(total: int) -> int:
    """Levels above ``total`` leaves."""
    out = 0
    while FAN**out < total:
        out += 1
    return out


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows (tree, ...)`` with ``total``, the rows of their tree, and ``rank``, their place in it from 0, by ``order``.

    All rows are sorted once across the cluster; only counts by task and tree are added up, so a tree may hold
    any share of the rows.
    """
    placed = written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33).alias("part")
    counts = placed.groupBy(part, "tree").agg(F.count("*").alias("own"), F.min("place").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.sum("own").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("part", "tree", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("own").over(whole).alias("total"))
    return placed.withColumn("part", part).join(counts, ["part", "tree"]).withColumn("rank", F.col("place") - F.col("first") + F.col("before")).drop("part", "first", "before", "place")


def joined(nodes: DataFrame, below: int) -> DataFrame:
    """The records that take ``nodes``, which stand ``below`` levels above the leaves, up by HEIGHT levels or to their top."""

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        lower, total = rows["digest"].tolist(), int(rows["total"].iloc[0])
        height = min(HEIGHT, depth(total) - below)
        top = levels(lower, height)[-1][0]
        return pd.DataFrame({"tree": [rows["tree"].iloc[0]], "total": [total], "rank": [key[1]], "digest": [top], "lower": [lower], "height": [height]})

    return nodes.groupBy("tree", F.floor(F.col("rank") / RECORD).alias("own")).applyInPandas(join, f"{NODE}, lower array<binary>, height int")


def grown(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The tops ``(tree, digest)`` of the trees over ``leaves (tree, total, rank, digest)``, and their records, lowest first."""
    most = leaves.agg(F.max("total")).first()[0] or 0
    nodes, tops, records = leaves.select("tree", "total", "rank", "digest"), leaves.where("total = 1").select("tree", "digest"), []
    for below in range(0, depth(most), HEIGHT):
        record = written(joined(nodes.where(F.col("total") > FAN**below), below), "records")
        records.append(record)
        nodes = record.select("tree", "total", "rank", "digest")
        tops = tops.unionByName(record.where(F.col("total") <= FAN ** (below + HEIGHT)).select("tree", "digest"))
    return tops, records


def descended(requests: DataFrame, records: list[DataFrame]) -> DataFrame:
    """``requests (tree, digest, rank, path)`` taken down to the leaves.

    ``path`` gains one entry a level: the place of the chosen child in its run, then the other children.
    """
    kinds = dict(requests.dtypes)
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                if row["lower"] is None:
                    out.append([row[name] for name in kinds])
                    continue
                nodes = levels(list(row["lower"]), int(row["height"]))
                for i in range(len(nodes[0])):
                    path = list(row["path"])
                    for level in reversed(range(len(nodes) - 1)):
                        at = i // FAN**level
                        run = nodes[level][at - at % FAN : at - at % FAN + FAN]
                        path.append(bytes([at % FAN]) + b"".join(run[: at % FAN] + run[at % FAN + 1 :]))
                    new = row | {"digest": nodes[0][i], "rank": row["rank"] * FAN ** (len(nodes) - 1) + i, "path": path}
                    out.append([new[name] for name in kinds])
            yield pd.DataFrame(out, columns=list(kinds))

    for record in reversed(records):
        # Equal subtrees have one record, whichever tree they stand in.
        known = record.groupBy("digest").agg(F.first(F.struct("lower", "height")).alias("record")).select("digest", "record.*")
        requests = requests.join(known, "digest", "left").mapInPandas(step, schema)
    return requests


def proved(rows: DataFrame, *order: str) -> DataFrame:
    """``rows (tree, digest, ...)`` with ``top``, ``root`` and ``path``, from each row up to the root.

    ``tree`` names a row's source, in the order in which the sources' tops are joined; rows stand in a tree by
    ``order`` and then digest.  Digests are binary.  No rows give no rows.
    """
    leaves = written(ranked(rows, *order, "digest"), "leaves")
    tops, records = grown(leaves)
    tops = written(ranked(tops.select(F.lit("").alias("tree"), F.col("tree").alias("own"), "digest"), "own"), "tops")
    roots, upper = grown(tops)
    start = roots.select("tree", "digest", F.lit(0).cast("long").alias("rank"), F.array().cast("array<binary>").alias("path"), F.col("digest").alias("root"))
    sources = descended(start, upper).join(tops.select("rank", "own"), "rank")
    requests = sources.select(F.col("own").alias("tree"), "digest", F.lit(0).cast("long").alias("rank"), "path", "root", F.col("digest").alias("top"))
    paths = descended(requests, records).select("tree", "rank", "root", "top", F.reverse("path").alias("path"))
    return leaves.join(paths, ["tree", "rank"]).drop("total", "rank")


def folded(digest: Column, path: Column) -> Column:
    """A struct: ``folded``, the root that a digest and its path give, and ``proof``, the SHA-256 of all other nodes on the path."""

    @F.pandas_udf("folded string, proof string")
    def fold(digests: pd.Series, paths: pd.Series) -> pd.DataFrame:
        out = []
        for own, path in zip(digests, paths, strict=True):
            others = hashlib.sha256()
            for step in path:
                place, rest = 32 * step[0], step[1:]
                others.update(rest.hex().encode())
                own = parent([rest[:place], own, rest[place:]])
            out.append((own.hex(), others.hexdigest()))
        return pd.DataFrame(out, columns=["folded", "proof"])

    return fold(digest, path)
