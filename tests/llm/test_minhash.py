"""MinHash near-duplicates against comparing every pair, on texts made up for the tests."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from cadenza.llm import minhash


def plain_sets(text, size):
    words = text.lower().split() if text else []
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def plain_components(texts, size, percent):
    sets, root = [plain_sets(t, size) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


def texts():
    """Families of near-copies around the threshold, a shared passage, copies and odd texts."""
    rng = np.random.default_rng(8)
    word = lambda: f"w{rng.integers(100_000)}"
    passage = [word() for _ in range(60)]
    out = [None, "", " \n ", "one", "ONE", "one two", "One  two", "x " * 5000]
    for family in range(6):
        base = [word() for _ in range(150)] + (passage if family % 2 else [])
        for copy in range(12):
            changed = list(base)
            for at in rng.integers(len(base), size=copy // 2 + family):
                changed[at] = word()
            out += [" ".join(changed)] * (1 + copy % 2)
    return out + [" ".join(passage + [word() for _ in range(20)]) for _ in range(40)]


def test_components_equal_comparing_every_pair(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(rows)], "doc_id long, text string, digest string, node int")
    for size, percent in ((3, 85), (5, 80)):
        found = minhash.near_duplicates(docs, size, percent).collect()
        assert sorted(tuple(r) for r in found) == plain_components(rows, size, percent)


def test_links_between_groups_that_share_a_bucket_are_found(spark):
    """B is like A and C, but A is not like C, whichever of them heads a bucket."""
    words = [f"v{i}" for i in range(400)]
    chain = [" ".join(words[at : at + 200]) for at in range(0, 200, 12)]
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    assert {r.component_id for r in minhash.near_duplicates(docs, 3, 85).collect()} == {0}


def test_repeated_and_missing_ids_and_no_rows(spark):
    long, other = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    rows = [(None, long), (None, long + " end"), (1, long), (1, other), (2, other + " end"), (None, "alone here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.id or 0, r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, 3, 85).collect()), key=str)
    assert found == [(0, 1, None), (0, 48, 1), (0, 49, 1), (1, 48, 1), (1, 48, 1), (2, 49, 1)]
    assert minhash.near_duplicates(docs.where("false")).isEmpty()


def test_unlinked_variants_of_one_text_are_not_compared_in_pairs(spark, monkeypatch):
    """Variants share all their passages with others, so only the sets as a whole tell them apart."""
    passages = [[" ".join(f"{kind}{i}x{j}" for j in range(10)) for kind in "pq"] for i in range(15)]
    chosen = list(combinations(range(15), 3))[::3]
    rows = [" ".join(passages[i][i in other] for i in range(15)) for other in chosen]
    compared, linked_sets = [], minhash._linked_sets

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return linked_sets(pairs, sets, percent)

    monkeypatch.setattr(minhash, "_linked_sets", counted)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = minhash.near_duplicates(docs, 3, 85).collect()
    assert sorted(tuple(r) for r in found) == plain_components(rows, 3, 85)
    assert sum(compared) < len(rows)
