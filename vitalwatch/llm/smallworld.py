"""Near-duplicate embeddings, found with small-world graphs.

The vectors are dealt over shards, and each shard links its own in a hierarchical navigable small-world
graph: upper layers of ever fewer vectors lead a search close to its goal, the lowest holds all.  Every
vector is then searched for in every shard.  Searches and insertions run for a thousand vectors at a time,
one step for all together, as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.components import Forest, connected_components
from vitalwatch.llm.storage import written
from vitalwatch.llm.vectors import matrix, usable

#: Links of a vector in the lowest layer, and in those above.
LINKS, UPPER_LINKS = 24, 12
#: Vectors inserted or searched for at a time, and links followed from each in one step.
BATCH, STEP = 512, 4
#: Candidates that a search keeps at first; doubled until an audit finds this share of a vector's true links.
BEAM, RECALL = 32, 0.99
#: Vectors with links whose searches are audited against all vectors of a shard, and vectors looked at to find them.
AUDIT, LOOKED_AT = 128, 2048
#: Beams of this part of a shard's vectors cost more than comparing with all.
WIDE = 8
#: At least so many shards, so that small data is spread too, and at most so many vectors in each.
SHARDS, SHARD_ROWS = 6, 100_000


class SmallWorld:
    """A graph over the unit vectors ``x`` (rows, single precision)."""

    def __init__(self, x: np.ndarray, seed: int = 0) -> None:
        self.x = x
        level = np.floor(np.random.default_rng(seed).exponential(1 / np.log(UPPER_LINKS), len(x))).astype(int)
        if len(x):
            level[0] = max(level.max(), 0)  # the first vector is in every layer: searches enter there
        self.layers = [np.full((len(x), LINKS if k == 0 else UPPER_LINKS), -1, np.int32) for k in range(level.max() + 1)] if len(x) else []
        at = 1
        while at < len(x):  # a batch is never larger than the graph it joins
            end = min(len(x), at + min(BATCH, at))
            self._insert(np.arange(at, end), level)
            at = end

    def _insert(self, new: np.ndarray, level: np.ndarray) -> None:
        entry = np.zeros((len(new), 1), np.int32)
        among = self.x[new] @ self.x[new].T
        np.fill_diagonal(among, -np.inf)
        for k in range(len(self.layers) - 1, -1, -1):
            ids, near = self._search_layer(self.x[new], entry, k, BEAM if k == 0 else UPPER_LINKS)
            entry = ids[:, :4]
            here = np.flatnonzero(level[new] >= k)
            if not len(here):
                continue
            ids = np.concatenate([ids[here], np.broadcast_to(new[here], (len(here), len(here)))], axis=1)
            near = np.concatenate([near[here], among[np.ix_(here, here)]], axis=1)
            width = self.layers[k].shape[1]
            best = np.argsort(-near, axis=1, kind="stable")[:, :width]
            ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
            ids = np.where(np.isfinite(near), ids, -1)
            self.layers[k][new[here], : ids.shape[1]] = ids
            self._link_back(self.layers[k], np.repeat(new[here], ids.shape[1]), ids.ravel())

    def _link_back(self, links: np.ndarray, new: np.ndarray, old: np.ndarray) -> None:
        """Offer each new vector to those it links to, which keep their closest, and always their oldest link."""
        new, old = new[old >= 0], old[old >= 0]
        order = np.argsort(old, kind="stable")
        new, old = new[order], old[order]
        nodes, first, count = np.unique(old, return_index=True, return_counts=True)
        offers = np.full((len(nodes), min(int(count.max(initial=0)), 64)), -1, np.int64)
        place = np.arange(len(old)) - np.repeat(first, count)
        fits = place < offers.shape[1]
        offers[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = new[fits]
        every = np.concatenate([links[nodes], offers], axis=1)
        near = np.einsum("ijk,ik->ij", self.x[every], self.x[nodes])
        near[every < 0] = -np.inf
        near[:, 0] = np.where(every[:, 0] >= 0, np.inf, -np.inf)
        repeated = np.sort(every, axis=1)
        if (repeated[:, 1:] == repeated[:, :-1]).any():
            near[(every[:, :, None] == every[:, None, :])[:, :, :].cumsum(axis=2)[:, np.arange(every.shape[1]), np.arange(every.shape[1])] > 1] = -np.inf
        best = np.argsort(-near, axis=1, kind="stable")[:, : links.shape[1]]
        links[nodes] = np.where(np.isfinite(np.take_along_axis(near, best, 1)) | (best == 0), np.take_along_axis(every, best, 1), -1)

    def _search_layer(self, q: np.ndarray, entry: np.ndarray, k: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` closest vectors found for each row of ``q``, closest first, with their cosines; -inf where fewer."""
        links, rows = self.layers[k], np.arange(len(q))[:, None]
        ids = np.full((len(q), beam), -1, np.int32)
        near = np.full((len(q), beam), -np.inf, np.float32)
        entry = entry[:, :beam]
        ids[:, : entry.shape[1]] = entry
        near[:, : entry.shape[1]] = np.where(entry >= 0, np.einsum("ijk,ik->ij", self.x[entry], q), -np.inf)
        open_ = np.isfinite(near)
        left = np.arange(len(q))
        while len(left):
            i, n, o = ids[left], near[left], open_[left]
            step = np.argsort(~o, axis=1, kind="stable")[:, :STEP]  # beams are sorted: the closest open ones
            going = np.take_along_axis(o, step, 1)
            np.put_along_axis(o, step, False, 1)
            new = np.where(going[:, :, None], links[np.take_along_axis(i, step, 1)], -1).reshape(len(left), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            cosine = np.einsum("ijk,ik->ij", self.x[new], q[left])
            cosine[(new < 0) | (cosine <= n[:, -1:])] = -np.inf
            known = np.isfinite(cosine)
            at = np.nonzero(known)
            cosine[at[0][(i[at[0]] == new[at][:, None]).any(axis=1)], at[1][(i[at[0]] == new[at][:, None]).any(axis=1)]] = -np.inf
            i, n, o = np.concatenate([i, new], 1), np.concatenate([n, cosine], 1), np.concatenate([o, np.isfinite(cosine)], 1)
            best = np.argsort(-n, axis=1, kind="stable")[:, :beam]
            ids[left], near[left], open_[left] = (np.take_along_axis(v, best, 1) for v in (i, n, o))
            left = left[open_[left].any(axis=1)]
        return ids, near

    def search(self, q: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros((len(q), 1), np.int32)
        for k in range(len(self.layers) - 1, 0, -1):
            entry = self._search_layer(q, entry, k, UPPER_LINKS)[0][:, :4]
        return self._search_layer(q, entry, 0, beam)

    def links(self, q: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``q``, vector) of cosine about ``least`` or more.

        Where links fill a whole beam there may be more of them, and the row is compared with all vectors.
        So are all rows if the beam is wide.
        """
        if beam * WIDE >= len(self.x):
            return np.nonzero(q @ self.x.T >= least)
        ids, near = self.search(q, beam)
        full = np.flatnonzero(near[:, -1] >= least)
        near[full] = -np.inf
        a, at = np.nonzero(near >= least)
        b = ids[a, at].astype(np.int64)
        c, d = np.nonzero(q[full] @ self.x.T >= least)
        return np.concatenate([a, full[c]]), np.concatenate([b, d])

    def audited_beam(self, least: float, q: np.ndarray, own: np.ndarray) -> int:
        """The narrowest beam, by doubling, that finds RECALL of the links of a vector, on average over some of ``q``.

        ``own`` has the number of each in this graph, or -1: matches with itself don't count.  Neither do
        vectors without links, nor those that are compared with all vectors anyway.
        """
        some, true = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, min(len(q), LOOKED_AT), AUDIT):
            linked = q[at : at + AUDIT] @ self.x.T >= least + 1e-6  # sums in another order may differ in the last digits
            inside = np.flatnonzero(own[at : at + AUDIT] >= 0)
            linked[inside, own[at + inside]] = False
            count = linked.sum(axis=1)
            some.append(at + np.flatnonzero(count))
            true.append(count[count > 0])
            if sum(map(len, some)) >= AUDIT:
                break
        rows, wanted, beam = np.concatenate(some), np.concatenate(true), BEAM
        while len(rows) and beam * WIDE < len(self.x):
            ids, near = self.search(q[rows], beam)
            searched = near[:, -1] < least
            found = ((near >= least) & (ids != own[rows][:, None])).sum(axis=1)
            if not searched.any() or np.minimum(found / wanted, 1)[searched].mean() >= RECALL:
                break
            beam *= 2
        return beam


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors (vec_id, embedding)``.

    Vectors link where their cosine, in double precision, is at least ``least``.  ``n_links`` counts the
    other rows linked directly; ``component_id`` is the smallest vec_id that links lead to, and the row of
    that id is ``kept``.  Equal vectors are searched for once.  Vectors that are null, zero or hold null or
    non-finite components link with nothing.  Vectors of different lengths are never compared.  Rows that
    repeat an id are linked like any others; other columns are ignored.
    """
    keyed = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).withColumn("node", F.when(usable("embedding"), F.xxhash64("embedding")))
    nodes = written(keyed.where("node is not null").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id")), "vectors")
    shards = max(SHARDS, -(-nodes.count() // SHARD_ROWS))
    members = nodes.select(F.pmod("node", F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("query"), "node", "embedding", "copies")
    queries = nodes.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("query"), "node", "embedding", "copies")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, graphs = None, [], {}
        forest = Forest()

        def build(asked: pa.RecordBatch) -> None:
            """Link the shard's vectors; ``asked``, the first vectors of all shards by hash, are searched for as an audit."""
            own = pa.Table.from_batches(parts)
            lengths = own.column("embedding").combine_chunks().value_lengths().to_numpy()
            asked_lengths = asked.column("embedding").value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = own.take(pa.array(np.flatnonzero(lengths == length)))
                x = unit(matrix(rows.column("embedding")))
                graph, names = SmallWorld(x.astype(np.float32)), rows.column("node").to_numpy()
                some = pa.concat_tables([pa.Table.from_batches([asked.take(pa.array(np.flatnonzero(asked_lengths == length)))]), rows.take(pa.array(np.arange(0, len(rows), -(-len(rows) // AUDIT))))])
                some = some.take(pa.array(np.random.default_rng(0).permutation(len(some))))
                node = some.column("node").to_numpy()
                at = np.minimum(np.searchsorted(names, node), len(names) - 1)  # rows come sorted by node
                beam = graph.audited_beam(least - 1e-5, unit(matrix(some.column("embedding"))).astype(np.float32), np.where(names[at] == node, at, -1))
                graphs[int(length)] = (graph, beam, x, names, rows.column("copies").to_numpy())
            parts.clear()

        for batch in batches:
            numbers = batch.column("shard").to_numpy() * 2 + batch.column("query").to_numpy(zero_copy_only=False)
            for number in np.unique(numbers):
                own = batch.take(pa.array(np.flatnonzero(numbers == number)))
                if number // 2 != shard:
                    shard, graphs = number // 2, {}
                    parts.clear()
                if number % 2 == 0:
                    parts.append(own)
                    continue
                if parts:
                    build(own)
                lengths = own.column("embedding").value_lengths().to_numpy()
                for length in np.unique(lengths):
                    if int(length) not in graphs:
                        continue
                    graph, beam, x, names, copies = graphs[int(length)]
                    rows = own.take(pa.array(np.flatnonzero(lengths == length)))
                    q, asked = unit(matrix(rows.column("embedding"))), rows.column("node").to_numpy()
                    counts, links = np.zeros(len(q), np.int64), []
                    for at in range(0, len(q), BATCH):
                        a, b = graph.links(q[at : at + BATCH].astype(np.float32), least - 1e-5, beam)
                        a += at
                        true = np.concatenate([np.einsum("ij,ij->i", q[a[i : i + 65536]], x[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0)]) >= least
                        a, b = a[true & (asked[a] != names[b])], b[true & (asked[a] != names[b])]
                        counts += np.bincount(a, copies[b], len(q)).astype(np.int64)
                        links += [(i, j) for i, j in zip(asked[a].tolist(), names[b].tolist(), strict=True) if forest.join(i, j)]
                    some = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_pydict({
                        "a": pa.array(asked[some].tolist() + [i for i, _ in links], pa.int64()), "b": pa.array([None] * len(some) + [j for _, j in links], pa.int64()),
                        "links": pa.array(counts[some].tolist() + [None] * len(links), pa.int64()),
                    })

    dealt = members.unionByName(queries).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "query", "node")
    found = written(dealt.mapInArrow(search, "a long, b long, links long"), "links")
    counts = found.where("links is not null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    named = nodes.select("node", "copies", "least_id").join(counts, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = written(named, "groups")
    least_ids = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least_ids, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = keyed.where("node is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return keyed.where("node is not null").join(named, "node").select("vec_id", "n_links", "component_id").unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
