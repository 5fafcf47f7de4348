"""The near-duplicate join against plain comparisons of all sets."""

import itertools
import re

import numpy as np
import pytest

from vitalwatch.llm import jaccard


def plain_sets(texts, n):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    return sets


def plain_groups(ids, sets, percent):
    """The smallest id of each text's group, and its number of links."""
    links = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    group = list(range(len(sets)))
    for i, j in links:
        a, b = group[i], group[j]
        group = [a if g == b else g for g in group]
    return [min(ids[j] for j in range(len(ids)) if group[j] == group[i]) for i in range(len(ids))], [sum(i in link for link in links) for i in range(len(ids))]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: two families of near copies, one of them large, exact copies, a passage that many share, odd rows."""
    rng = np.random.default_rng(7)
    word = lambda k: [f"w{i}" for i in rng.integers(0, 4000, k)]
    passage, out = word(40), [None, "", " \n", "one", "ONE", "one two", "one  two"]
    for size, members in ((60, 90), (200, 12)):
        base = word(size)
        for _ in range(members):
            own = list(base)
            for at in rng.integers(0, size, rng.integers(0, 4)):
                own[at] = f"x{rng.integers(9)}"
            out.append(" ".join(own))
    out += [" ".join(word(int(k)) + passage) for k in rng.integers(3, 60, 60)]
    return out + out[20:30]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
@pytest.mark.parametrize("small_blocks", [False, True])
def test_groups_and_links_equal_a_plain_join(spark, texts, monkeypatch, n, percent, small_blocks):
    if small_blocks:  # large lists and clusters are then compared in pairs of blocks
        monkeypatch.setattr(jaccard, "LIST_BLOCK", 20)
        monkeypatch.setattr(jaccard, "CLUSTER_BLOCK", 1500)
        monkeypatch.setattr(jaccard, "BLOCK_BYTES", 5000)
        monkeypatch.setattr(jaccard, "SHARD_BYTES", 5000)
    ids = [7 * i % 1009 for i in range(len(texts))]
    rows = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(5)
    sets = plain_sets(texts, n)
    component, n_links = plain_groups(ids, sets, percent)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard.near_duplicate_groups(rows, n, percent).collect()}
    assert found == {i: (len(s), c, k) for i, s, c, k in zip(ids, sets, component, n_links, strict=True)}
    if not small_blocks:
        kept = sorted(r.doc_id for r in jaccard.deduplicated(rows, n, percent).collect())
        assert kept == sorted(i for i, c in zip(ids, component, strict=True) if i == c)


def test_trie_walks_find_all_similar_sets():
    rng = np.random.default_rng(3)
    core = np.arange(100, 150, dtype=np.uint64)
    sets = [np.unique(np.concatenate([core[rng.random(50) < 0.95], rng.integers(0, 90, rng.integers(1, 6)).astype(np.uint64)])) for _ in range(60)]
    sets += [np.unique(rng.integers(0, 300, 30).astype(np.uint64)) for _ in range(40)]
    for percent in (50, 80, 95):
        found = dict(jaccard.trie_links(sets[:50], sets[30:], percent))
        for i, own in enumerate(sets[30:]):
            want = [j for j, x in enumerate(sets[:50]) if 100 * len(np.intersect1d(x, own)) >= percent * len(np.union1d(x, own))]
            assert found.get(i, np.zeros(0)).tolist() == want


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, text_key string")
    assert jaccard.near_duplicate_groups(empty).count() == 0 and jaccard.deduplicated(empty).count() == 0
    rows = spark.createDataFrame([(1, "a b c", "k"), (1, "a b c", "k"), (None, "a b c", "m"), (None, None, "n"), (4, "x y", None)], empty.schema)
    assert sorted(map(tuple, jaccard.deduplicated(rows).collect()), key=str) == [(1, "a b c", "k"), (4, "x y", None), (None, None, "n")]
