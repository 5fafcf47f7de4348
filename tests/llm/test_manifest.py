"""Hash trees against ones built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vitalwatch.llm import manifest

h = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain(nodes):
    """The top of a tree, and for each leaf the other nodes of its path, upwards."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = at - at % 3
            paths[i] += nodes[run:at] + nodes[at + 1 : run + 3]
        nodes, place = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [at // 3 for at in place]
    return nodes[0], paths


@pytest.mark.parametrize("height", [1, 5])
def test_proofs_equal_plain_trees(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "RECORD", 3**height)
    sizes = {None: 1, "": 4, "B": 300, "a": 2, "é": 9, "c": 1, "d": 10}
    rows = [(i, source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(500, "B")] * 8  # repeated rows
    frame = spark.createDataFrame(rows, "doc_id long, source string").repartition(4)
    leaves = frame.select(manifest.tree_name("source").alias("tree"), "doc_id", F.unhex(manifest.digest_of("doc_id", "source")).alias("digest"), F.lit(1).alias("rest"))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: [h(field(i), field(s)) for i, source in sorted(rows, key=lambda r: r[0]) if source == s] for s in sources}
    tops = {s: plain(x) for s, x in own.items()}
    root, above = plain([tops[s][0] for s in sources])
    want = sorted((leaf, tops[s][0], root, h(*path, *above[k]), root) for k, s in enumerate(sources) for leaf, path in zip(own[s], tops[s][1], strict=True))
    found = manifest.proved(leaves, "doc_id").withColumn("fold", manifest.folded("digest", "path")).collect()
    assert sorted((bytes(r.digest).hex(), bytes(r.top).hex(), bytes(r.root).hex(), r.fold.proof, r.fold.folded) for r in found) == want


def test_no_rows_give_no_proofs(spark):
    assert manifest.proved(spark.createDataFrame([], "tree string, doc_id long, digest binary"), "doc_id").count() == 0
