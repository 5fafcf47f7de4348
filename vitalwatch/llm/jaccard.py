"""Near-duplicate texts: a Jaccard join of word n-gram sets by prefixes and tries.

Every text's set of hashed n-grams stands in one global order, rarest first.  Two similar sets share an
n-gram among the first few of both, so only those few are shuffled, and n-grams that a single text holds
are left out.  To count how many texts hold an n-gram, blocks of texts send their packed n-grams to shards
by hash and get the counts back.  Sets that meet in a posting list and pass the bounds on length, position
and bitmap fall into one cluster.  Clusters are small and hold every link; their sets are compared in
full, in a trie that all sets of a block walk together.  Large lists and clusters are split into blocks
that are compared in pairs, so no task grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.components import Forest, connected_components
from vitalwatch.llm.storage import discard, written
from vitalwatch.llm.wordhash import MIX, mixed, pieces, words

#: Bytes of text in a block, and about as many as give one shard its n-grams.
BLOCK_BYTES, SHARD_BYTES = 4_000_000, 12_000_000
#: Members up to which all pairs of a posting list are weighed at once, and members of a block of a longer one.
SHORT, LIST_BLOCK = 32, 4096
#: N-grams in a block of a cluster.
CLUSTER_BLOCK = 1_000_000
#: log2 of the most bits in the table that says which texts to read again (64 MB); past it, more texts are shuffled.
MOST_BITS = 29

POSTING = "shingle long, held long, set_key long, size int, before int, after int, bitmap binary"
PACKED = "block long, shard long, start int, grams int, sets int, payload binary"
PACKED_ARROW = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("start", pa.int32()), ("grams", pa.int32()), ("sets", pa.int32()), ("payload", pa.binary())])


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams of words.

    A text of fewer than ``n`` words is one n-gram; one without words has none.
    """
    return [own for piece in pieces(texts) for own in _sets(piece, n)]


def _sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    word, _, _, first, _ = words(texts)
    gram = np.zeros(max(len(word) - n + 1, 0), np.uint64)
    for k in range(n):
        gram = mixed((gram ^ word[k : k + len(gram)]) * MIX)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n:
            own = np.sort(gram[a : b - n + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = mixed((whole ^ word[k]) * MIX)
            sets.append(whole)
        else:
            sets.append(gram[:0])
    return sets


def set_key(grams: np.ndarray) -> int:
    """Equal for equal sets."""
    place = np.arange(1, len(grams) + 1, dtype=np.uint64) * MIX
    return int(mixed(np.bitwise_xor.reduce(mixed(grams ^ place), keepdims=True) + np.uint64(len(grams)))[0].astype(np.int64))


def parity_bitmap(grams: np.ndarray) -> bytes:
    """256 bits, each flipped by the n-grams that fall on it: two sets differ in at least as many n-grams as bits."""
    return np.packbits((np.bincount((grams >> np.uint64(8)) & np.uint64(255), minlength=256) & 1).astype(np.uint8)).tobytes()


def in_table(table: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set in a table of 2**n bits."""
    slot = h >> np.uint64(64 - (len(table) * 8).bit_length() + 1)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table that has a bit set for every value of the single column, at least 16 times as long as there are values.

    Built by mergeable aggregates.  The Spark driver receives the table, of 2**MOST_BITS bits at most.
    """
    (name,) = hashes.columns
    bits = min(max(hashes.count().bit_length() + 4, 15), MOST_BITS)
    slot = F.shiftrightunsigned(name, 64 - bits)
    parts = hashes.where(F.col(name).isNotNull()).groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits"))
    table = np.zeros((1 << bits) // 8, np.uint8)
    for part, own in parts.toLocalIterator():
        table[part * 4096 : (part + 1) * 4096] = np.frombuffer(own, np.uint8)
    return table


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers, byte by byte of all their values, so that the zeros of small numbers take no room."""
    return zstandard.compress(b"".join(np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes() for x in arrays), 1)


def unpacked(payload: bytes, *kinds: tuple[type, int]) -> list[np.ndarray]:
    raw, at, out = zstandard.decompress(payload), 0, []
    for kind, length in kinds:
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(raw, np.uint8, width * length, at).reshape(width, length)
        out.append(np.ascontiguousarray(planes.T).view(kind).reshape(length))
        at += width * length
    return out


def gram_blocks(texts: DataFrame, n: int, shard_bits: int) -> DataFrame:
    """Blocks of texts as packed rows: one that says which sets hold which n-gram, and each shard's n-grams in order.

    Of an n-gram's hash, 48 bits are sent: texts whose n-grams collide are compared needlessly, and none is missed.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch.column("text"), BLOCK_BYTES):
                sets = list({set_key(x): x for x in _sets(piece, n) if len(x)}.items())
                if not sets:
                    continue
                size = np.array([len(x) for _, x in sets], np.uint32)
                gram = np.concatenate([x for _, x in sets]) >> np.uint64(16)
                order = np.argsort(gram, kind="stable")
                own = np.repeat(np.arange(len(sets), dtype=np.uint32), size)[order]
                gram, held = np.unique(gram, return_counts=True)
                held = held.astype(np.uint32)
                keys = np.array([key for key, _ in sets], np.int64)
                bitmaps = np.frombuffer(b"".join(parity_bitmap(x) for _, x in sets), np.uint64)
                rows = [(block, block % 1_000_003 % (1 << shard_bits), -1, len(gram), len(sets), packed(held, size, keys, bitmaps, own))]
                edges = np.searchsorted(gram >> np.uint64(48 - shard_bits), np.arange((1 << shard_bits) + 1, dtype=np.uint64)).tolist()
                for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    if b > a:
                        rows.append((block, shard, a, b - a, 0, packed(np.diff(gram[a:b], prepend=np.uint64(0)), held[a:b])))
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), PACKED_ARROW, strict=True)], schema=PACKED_ARROW)
                block += 1

    return texts.mapInArrow(split, PACKED)


def counted(shard: pa.Table) -> pa.Table:
    """A shard's rows with, instead of all n-grams, those that several sets hold, and how many do."""
    starts, sizes, payloads = (shard.column(x).to_pylist() for x in ("start", "grams", "payload"))
    rows = [i for i, start in enumerate(starts) if start >= 0]
    if not rows:
        return shard
    grams, held = zip(*(unpacked(payloads[i], (np.uint64, sizes[i]), (np.uint32, sizes[i])) for i in rows), strict=True)
    grams = [np.cumsum(x, dtype=np.uint64) for x in grams]
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(place, np.concatenate(held)).astype(np.uint64)[place]
    at = 0
    for i, own in zip(rows, grams, strict=True):
        many = total[at : at + len(own)]
        keep = np.flatnonzero(many > 1)
        payloads[i] = packed(np.diff(keep.astype(np.uint32), prepend=np.uint32(0)), np.diff(own[keep], prepend=np.uint64(0)), many[keep])
        sizes[i] = len(keep)
        at += len(own)
    return shard.set_column(3, "grams", pa.array(sizes, pa.int32())).set_column(5, "payload", pa.array(payloads, pa.binary()))


def prefixes(block: pa.Table, percent: int) -> pa.Table:
    """The postings of a block's sets: of their first n-grams in the global order, those that other sets hold too."""
    starts, grams, sets, payloads = (block.column(x).to_pylist() for x in ("start", "grams", "sets", "payload"))
    head = starts.index(-1)
    kinds = ((np.uint32, grams[head]), (np.uint32, sets[head]), (np.int64, sets[head]), (np.uint64, 4 * sets[head]))
    held, size, keys, bitmaps = unpacked(payloads[head], *kinds)
    own = unpacked(payloads[head], *kinds, (np.uint32, int(held.sum(dtype=np.int64))))[-1]
    parts = [[np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)]]
    for start, n, payload in zip(starts, grams, payloads, strict=True):
        if start >= 0:
            at, gram, many = unpacked(payload, (np.uint32, n), (np.uint64, n), (np.uint64, n))
            parts.append([start + np.cumsum(at, dtype=np.int64), np.cumsum(gram, dtype=np.uint64), many])
    at, gram, many = (np.concatenate(x) for x in zip(*parts, strict=True))
    begin, times = (np.cumsum(held, dtype=np.int64) - held)[at], held[at].astype(np.int64)
    end = np.cumsum(times)
    row = own[np.arange(end[-1] if len(end) else 0) + np.repeat(begin - end + times, times)].astype(np.int64)
    gram, many = np.repeat(gram, times), np.repeat(many, times)
    order = np.lexsort((gram, many, row))
    row, gram, many = row[order], gram[order], many[order]
    shared = np.bincount(row, minlength=len(size))
    before = np.arange(len(row)) - (np.cumsum(shared) - shared)[row]
    size = size.astype(np.int64)
    alone = size - shared  # n-grams of no other set come first and link nothing
    first = size - -(-percent * size // 100) + 1
    keep = np.flatnonzero(before + alone[row] < first[row])
    row, before = row[keep], before[keep]
    bits = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(size), [None, pa.py_buffer(bitmaps.tobytes())]).cast(pa.binary())
    return pa.table({
        "shingle": gram[keep].astype(np.int64), "held": many[keep].astype(np.int64), "set_key": keys[row], "size": size[row].astype(np.int32),
        "before": before.astype(np.int32), "after": (shared[row] - before).astype(np.int32), "bitmap": bits.take(pa.array(row)),
    })


def postings(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """For each set, those of its first n-grams that may link it: one of them is shared by any similar set."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = max(size // SHARD_BYTES, 1).bit_length()
    shards = gram_blocks(texts, n, shard_bits).groupBy("shard").applyInArrow(counted, PACKED)
    return shards.groupBy("block").applyInArrow(lambda block: prefixes(block, percent), POSTING)


def least_shared(a, b, percent: int):
    """How many n-grams sets of ``a`` and ``b`` n-grams must share."""
    return -(-percent * (a + b) // (100 + percent))


def block_pairs(own: Column, blocks: Column) -> Column:
    """The pairs of blocks, each named once, that need block ``own`` out of ``blocks``."""
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))


class Lists:
    """Whole posting lists, sorted by n-gram and pair of blocks, as arrays."""

    def __init__(self, rows: pd.DataFrame, percent: int) -> None:
        self.percent = percent
        rows = rows.drop_duplicates(["shingle", "i", "j", "set_key"])
        self.key = rows["set_key"].to_numpy()
        self.size, self.before, self.after = (rows[x].to_numpy(np.int64) for x in ("size", "before", "after"))
        self.bits = np.frombuffer(b"".join(rows["bitmap"]), np.uint64).reshape(-1, 4)
        name = rows[["shingle", "i", "j"]].to_numpy()
        self.edges = np.concatenate([[0], np.flatnonzero((name[1:] != name[:-1]).any(axis=1)) + 1, [len(name)]])

    def may_link(self, i: np.ndarray | int, j: np.ndarray) -> np.ndarray:
        """Which members ``j`` could be similar to ``i``, by length, position in both sets and bitmap."""
        need = least_shared(self.size[i], self.size[j], self.percent)
        most = np.minimum(self.before[i], self.before[j]) + np.minimum(self.after[i], self.after[j])
        apart = np.bitwise_count(self.bits[j] ^ self.bits[i]).sum(axis=1, dtype=np.int64)
        return (most >= need) & (apart <= self.size[i] + self.size[j] - 2 * need)

    def short_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of members that could be linked in lists of up to SHORT, by distance within the list."""
        length = np.diff(self.edges)
        end = np.repeat(np.where(length <= SHORT, self.edges[1:], 0), length)
        i = np.arange(len(self.key))
        for apart in range(1, SHORT):
            i = i[i + apart < end[i]]
            if not len(i):
                return
            now = i[self.may_link(i, i + apart)]
            yield now, now + apart

    def long_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs that connect, within each longer list, all members that could be linked: fewer pairs than members."""
        at = np.flatnonzero(np.diff(self.edges) > SHORT)
        for start, end in zip(self.edges[at].tolist(), self.edges[at + 1].tolist(), strict=True):
            left, queue = np.arange(start, end), []
            while len(left):
                if not queue:
                    queue, left = [left[0]], left[1:]
                i = queue.pop()
                near = self.may_link(i, left)
                queue += left[near].tolist()
                yield np.full(near.sum(), i), left[near]
                left = left[~near]


def whole_lists(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[Lists]:
    """The posting lists of a partition sorted by n-gram, many at a time, none of them split."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        name = batch[["shingle", "i", "j"]].to_numpy()
        other = np.flatnonzero((name != name[-1]).any(axis=1))
        last = int(other[-1]) + 1 if len(other) else 0
        if last or rest and (rest[0][["shingle", "i", "j"]].to_numpy()[0] != name[0]).any():
            yield Lists(pd.concat([*rest, batch.iloc[:last]], ignore_index=True), percent)
            rest = []
        rest.append(batch.iloc[last:])
    if rest:
        yield Lists(pd.concat(rest, ignore_index=True), percent)


def clusters(lists: DataFrame, percent: int) -> DataFrame:
    """``(node, component)``: sets that could be linked, directly or through others, share a component."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = Forest()
        for own in whole_lists(batches, percent):
            found = [(own.key[i], own.key[j]) for search in (own.short_pairs, own.long_pairs) for i, j in search()]
            if found:
                a, b = (np.concatenate(x).tolist() for x in zip(*found, strict=True))
                new = [(x, y) for x, y in zip(a, b, strict=True) if forest.join(x, y)]
                yield pd.DataFrame(new, columns=["a", "b"]).astype("int64")

    blocks = F.ceil(F.col("held") / LIST_BLOCK)
    split = lists.withColumn("pair", F.explode(block_pairs(F.pmod("set_key", blocks), blocks))).select("*", "pair.i", "pair.j").drop("pair", "held")
    return connected_components(split.repartition("shingle", "i", "j").sortWithinPartitions("shingle", "i", "j").mapInPandas(search, "a long, b long"))


def trie_links(probes: list[np.ndarray], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each of ``sets`` with the numbers of the ``probes`` similar to it, where there are any.

    Sets whose n-grams stand in one order, the most frequent first, are the leaves of a trie.  All probes
    walk it at once: how many n-grams of a path each probe holds is counted once for all sets that share the
    path.  Where every probe misses more n-grams of the path than a similar set may, the subtree is left out.
    """
    size = np.array([len(x) for x in probes])
    longest = size * 100 // percent
    spare = longest - least_shared(size, longest, percent)
    known, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(known), ">u4")
    rank[np.argsort(-times, kind="stable")] = np.arange(len(known))
    paths = [np.sort(x) for x in np.split(rank[place], np.cumsum([len(x) for x in sets])[:-1])]
    # For each n-gram by rank, the probes that hold it.
    gram = np.concatenate(probes)
    at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
    hit = known[at] == gram
    holder = np.repeat(np.arange(len(probes)), size)[hit][np.argsort(rank[at[hit]], kind="stable")]
    held = np.bincount(rank[at[hit]].astype(np.int64), minlength=len(known))
    begin = np.cumsum(held) - held

    def hits(path: np.ndarray) -> np.ndarray:
        """How many n-grams of ``path`` each probe holds."""
        path = path.astype(np.int64)
        times = held[path]
        end = np.cumsum(times)
        return np.bincount(holder[np.arange(end[-1] if len(end) else 0) + np.repeat(begin[path] - end + times, times)], minlength=len(probes))

    order = sorted(range(len(sets)), key=lambda i: paths[i].tobytes())
    branches = [(0, np.zeros(len(probes), np.int64))]  # depths of the current path where it branched, and the hits up to there
    dead = None
    for k, i in enumerate(order):
        path = paths[i]
        after = paths[order[k + 1]] if k + 1 < len(order) else path[:0]
        common = min(len(path), len(after))
        differ = np.flatnonzero(path[:common] != after[:common])
        shared = int(differ[0]) if len(differ) else common
        if dead is None:
            depth, counts = branches[-1]
            whole = counts + hits(path[depth:])
            similar = np.flatnonzero(whole >= least_shared(size, len(path), percent))
            if len(similar):
                yield i, similar
        while branches[-1][0] > shared:
            branches.pop()
        if dead is not None and shared < dead:
            dead = None
        if dead is None and shared > branches[-1][0]:
            depth, counts = branches[-1]
            branches.append((shared, counts + hits(path[depth:shared])))
            if (shared - branches[-1][1] > spare).all():
                dead = shared


def linked(left: pd.DataFrame, right: pd.DataFrame | None, percent: int) -> pd.DataFrame:
    """For each set of a pair of blocks (or of one block), a set it is connected with and how many rows it links to."""
    both = left if right is None else pd.concat([left, right], ignore_index=True)
    sets = [np.frombuffer(x, np.uint64) for x in both["grams"]]
    start = 0 if right is None else len(left)
    copies, others, group = both["copies"].to_numpy(), np.zeros(len(both), np.int64), np.arange(len(both))
    for i, similar in trie_links(sets[: len(left)], sets[start:], percent):
        i += start
        others[i] += copies[similar].sum()
        if right is not None:
            others[similar] += copies[i]
        joined = np.unique(np.append(group[similar], group[i]))
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    if right is None:
        others -= copies  # every set is similar to itself
    keys = both["set_key"].to_numpy()
    return pd.DataFrame({"a": keys, "b": keys[group], "others": others})


def links(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b, others)`` from ``sets (set_key, component, blocks, copies, grams)``.

    Rows say that links connect ``a`` and ``b``; ``others``, summed over the rows of ``a``, counts the rows
    of other sets that it is similar to.
    """
    split = sets.withColumn("own", F.pmod("set_key", "blocks"))
    split = split.withColumn("pair", F.explode(block_pairs(F.col("own"), F.col("blocks")))).select("component", "pair.i", "pair.j", "own", "set_key", "copies", "grams")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        if i == j:
            return linked(rows, None, percent)
        left, right = rows[rows["own"] == i], rows[rows["own"] == j]
        return linked(left, right, percent) if len(left) and len(right) else pd.DataFrame({"a": [], "b": [], "others": []}, dtype="int64")

    return split.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long, others long")


def full_sets(texts: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``wanted (set_key, row_key, ...)`` with ``grams``, all n-grams of each set, from the text named ``row_key``."""
    table = texts.sparkSession.sparkContext.broadcast(bit_table(wanted.select("row_key")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row_key").to_numpy()
            _, first = np.unique(row, return_index=True)
            batch = batch.take(pa.array(np.sort(first[in_table(table.value, row[first].view(np.uint64))])))
            at = 0
            for piece in pieces(batch.column("text")):
                grams = pa.array([x.tobytes() for x in _sets(piece, n)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("row_key").slice(at, len(piece)), grams], ["row_key", "grams"])
                at += len(piece)

    sets = texts.mapInArrow(read, "row_key long, grams binary")
    return wanted.join(sets, "row_key").dropDuplicates(["row_key"])


def named(documents: DataFrame, n: int) -> DataFrame:
    """``(doc_id, row_key, n_shingles, set_key)`` for each row of ``documents``; ``row_key`` is the text's hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                sets = _sets(piece, n)
                columns = [*(batch.column(x).slice(at, len(piece)) for x in ("doc_id", "row_key")), pa.array([len(x) for x in sets], pa.int64()), pa.array([set_key(x) for x in sets], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_shingles", "set_key"])
                at += len(piece)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_key().alias("row_key"), "text").mapInArrow(read, f"doc_id {kind}, row_key long, n_shingles long, set_key long")


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def grouped(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component, n_links)`` for each row; a component is named by one of its sets' keys."""
    texts = documents.select(text_key().alias("row_key"), "text")
    rows = written(named(documents, n), "texts")
    lists = written(postings(texts, n, percent), "postings")
    near = written(clusters(lists, percent), "clusters")
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("row_key").alias("row_key"), F.min("n_shingles").alias("size"), F.count("*").alias("copies"))
    members = sets.join(near.withColumnRenamed("node", "set_key"), "set_key")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / CLUSTER_BLOCK).alias("blocks"))
    wanted = written(members.join(blocks, "component"), "members")
    pairs = written(links(full_sets(texts, wanted, n), percent), "links")
    groups = connected_components(pairs.select("a", "b")).withColumnRenamed("node", "set_key")
    others = pairs.groupBy(F.col("a").alias("set_key")).agg(F.sum("others").alias("others"))
    known = sets.join(others, "set_key", "left").join(groups, "set_key", "left")
    known = known.select("set_key", F.coalesce("component", "set_key").alias("component"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    out = written(rows.join(known, "set_key", "left").select("doc_id", F.col("row_key").alias("text_key"), "n_shingles", "component", F.coalesce("n_links", F.lit(0)).alias("n_links")), "groups")
    discard(rows, lists, near, wanted, pairs)
    return out


def near_duplicate_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, text_key, n_links)`` for each row of ``documents (doc_id, text)``.

    Texts link where the intersection of their sets of ``n``-word shingles is at least ``percent`` % of
    the union; A-Z count as a-z.  ``n_links`` counts the other rows linked directly; ``component_id`` is the
    smallest doc_id that links lead to, the row's own included.  A null or blank text has no shingles and
    links with nothing.  Rows that repeat an id are each judged by their own text, whose hash is
    ``text_key``; a null id never names a component unless all its ids are null.  Other columns are ignored.
    No rows give no rows.
    """
    rows = grouped(documents, n, percent)
    least = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = rows.join(least, "component", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_key", "n_links")


def deduplicated(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: the one with the smallest doc_id.

    Null and blank texts have no duplicates and stay.  Only rows that go, or that occur more than once, are
    looked up, so texts without duplicates need not be shuffled.
    """
    rows = grouped(documents, n, percent).where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("first")
    kept = rows.groupBy("component").agg(first)
    each = rows.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("times")).join(kept, "component")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    marks = each.select("doc_id", "text_key", stays.alias("stays"), "times").where("not stays or times > 1")
    keyed = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), text_key().alias("own_key"))
    marked = keyed.join(marks, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key")), "left")
    repeated = marked.where("stays").dropDuplicates(["own_id", "own_key"])
    return marked.where("stays is null").select("row.*").unionByName(repeated.select("row.*"))
