"""Jobs on documents against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cadenza.llm import decontaminate, license_scan, lm_score, mixing, simhash, toxicity
from cadenza.llm.graph import component_labels

LONG = " ".join(f"w{i}" for i in range(30_000))
PASSAGE = "One two three four five six seven eight nine ten eleven twelve"
ODD_TEXTS = [None, "", "   \n\t ", "...", "É é İ Σ.Σ", "one", LONG, LONG, PASSAGE, f"x {PASSAGE.upper()}, y", f"{LONG} {PASSAGE}"]
SCHEMA = "doc_id long, text string, source string, lang string, label string, bucket int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", None if i % 3 else "en", "clash", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[8], (None, PASSAGE, None, "en", "clash", 0)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, size=10):
    words, hit, found = plain_words(text), set(), set()
    for item, other in items:
        theirs = plain_words(other)
        width = min(size, len(theirs))
        windows = {tuple(theirs[i : i + width]) for i in range(len(theirs) - width + 1)} if theirs else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit |= set(range(i, i + width))
                found.add(str(item))
    return len(words), hit, sorted(found)


ITEMS = [(1, PASSAGE), (2, "y"), (3, None), (4, ""), (5, "Seven  eight-NINE"), (6, PASSAGE + " more"), (7, "é İ σ")]


def test_contamination_equals_a_plain_scan(spark, docs):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = decontaminate.find_contamination(docs, benchmark).collect()
    assert len(found) == docs.count()
    for row in found:
        n, hit, items = plain_hits(texts[row.id], ITEMS)
        covered = {i for s in row.spans for i in range(s.start, s.end)}
        assert (row.n_words, covered, row["items"]) == (n, hit, items)


def test_contaminated_documents_and_spans_are_removed(spark, docs, no_docs):
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 4, 5, 6, 7}
    cut = {r.doc_id: r.text for r in decontaminate.remove_contaminated(docs, benchmark, drop_documents=False).collect()}
    assert (cut[9], cut[8], cut[0], cut[6]) == ("x y", "", None, LONG)
    assert decontaminate.remove_contaminated(no_docs, benchmark).isEmpty()
    assert decontaminate.remove_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text, grams in [("a B  c d", [b"a b c", b"b c d"]), ("One two", [b"one two"]), ("é x", ["é x".encode()])]:
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("spread", [3, 64])
def test_every_close_pair_of_fingerprints_is_linked(spread):
    """Random points, and points crowded into few bits, through both trees, against all pairs."""
    rng = np.random.default_rng(0)
    points = np.unique(rng.integers(0, 1 << 63, 3000).astype(np.uint64) & np.uint64((1 << (4 * spread if spread < 16 else 63)) - 1))
    points = np.unique(np.concatenate([points, points[::7] ^ np.uint64(5)]))
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    expected = np.arange(len(points))
    while (lower := np.where(close, expected[None, :], len(points)).min(1)).tolist() != expected.tolist():
        expected = lower
    assert simhash.local_groups(points, 2).tolist() == expected.tolist()
    tree = simhash.build_tree(points[::3], 100.0, 2)
    row, leaf = simhash.leaves_of(points, tree, 2)
    leaves = [set(leaf[row == i]) for i in range(0, len(points), 50)]
    for i, own in zip(range(0, len(points), 50), leaves):
        assert all(own & set(leaf[row == j]) for j in np.flatnonzero(close[i]))


def test_near_duplicates_group_copies_and_empty_texts(docs, no_docs):
    found = {(r.id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(0, 0), (1, 0), (2, 0), (6, 6), (7, 6), (8, 8), (None, 8)} <= found
    kept = simhash.keep_one_per_component(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert 7 not in ids and 1 not in ids and ids.count(8) == 1 and None not in ids
    assert simhash.near_duplicates(no_docs).isEmpty()


def test_component_labels_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    labels = {r.node: r.label for r in component_labels(edges).collect()}
    assert labels == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_licences_are_found_by_phrase_and_by_template(docs, no_docs, spark):
    texts = ["All  rights, RESERVED all rights reserved", "x " * 500 + "Released under the MIT License.", "rights reserved all", None]
    rows = [r["_licenses"] for r in license_scan.scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert [[p.start for p in r.phrases] for r in rows] == [[0, 3], [], [], []]
    assert {b.label for b in rows[1].blocks} == {"mit"} and not rows[0].blocks and rows[3].n_words == 0
    assert license_scan.scan(docs).count() == docs.count() and license_scan.scan(no_docs).isEmpty()


def test_template_filters_lose_no_block():
    """The filtered join finds what comparing every block with every template finds."""
    rng = np.random.default_rng(1)
    vocabulary = [f"t{i}".encode() for i in range(25)]
    templates = [(str(i), " ".join(w.decode() for w in rng.choice(vocabulary, 8))) for i in range(20)]
    index = license_scan.build_index(templates, {w: int(n) for w, n in zip(vocabulary, rng.integers(0, 9, 25))}, 0.6)
    words = [bytes(w) for w in rng.choice([*vocabulary, *(b"z",) * 150], 2000)]
    expected = set()
    for start in range(0, len(words) - 32, 32):
        for label, text in templates:
            theirs = set(text.encode().split())
            if (share := len(theirs & set(words[start : start + 64])) / len(theirs)) >= 0.6:
                expected.add((label, start, share))
    assert expected and set(index.matches(words)) == expected


def test_a_long_licence_text_is_found_wherever_it_stands():
    """Made up: a licence of 700 words, some repeated, at every distance from a block's edge."""
    rng = np.random.default_rng(8)
    licence = [f"l{i}" for i in rng.integers(400, size=700)]
    index = license_scan.build_index([("long", " ".join(licence)), ("mit", "Released under the MIT License")], {}, 0.9)
    for before in (0, 1, 63, 500, 1023, 1500):
        words = [w.encode() for w in [*("x",) * before, *licence[:-5], *("y",) * 900]]
        found = list(index.matches(words))
        assert {label for label, _, _ in found} == {"long"} and max(share for _, _, share in found) > 0.95
        assert not list(index.matches(words[: before + 300]))


def plain_language_model_scores(texts, targets):
    """Score each text with the counts of all other texts, one word at a time."""
    streams = [[*w, None] if (w := plain_words(t)) else [] for t in texts]
    scale = sum(len(s) for s, t in zip(streams, targets) if t) / sum(map(len, streams))
    found = []
    for i, own in enumerate(streams):
        loss = []
        for factor, others in ((1, [s for j, s in enumerate(streams) if j != i and targets[j]]), (scale, [s for j, s in enumerate(streams) if j != i])):
            word = Counter(w for s in others for w in s)
            pair = Counter(p for s in others for p in zip([None, *s], s))
            single = lambda w: (factor * word[w] + 10 / sum(map(len, streams))) / (factor * word.total() + 10)
            chance = [(factor * pair[c, w] + 10 * single(w)) / (factor * word[c] + 10) for c, w in zip([None, *own], own)]
            loss.append(-np.log2(chance).mean() if own else None)
        found.append(loss[0] - loss[1] if own else None)
    return found


def test_language_model_scores_equal_a_plain_count(spark, monkeypatch):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["a", "B", "cc", "d!", "é"], rng.integers(1, 30))) for _ in range(40)]
    texts += [None, "", "...", "only", texts[0], texts[0]]
    targets = [i % 3 == 0 for i in range(len(texts))]
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", 200)
    monkeypatch.setattr(lm_score, "SHARD_WORDS", 100)
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, target int")
    scores = {r.id: r.score for r in lm_score.score_documents(rows, rows.where("doc_id % 3 = 0")).collect()}
    expected = plain_language_model_scores(texts, targets)
    assert len(scores) == len(texts)
    for i, score in enumerate(expected):
        assert scores[i] == (None if score is None else pytest.approx(score, abs=1e-9))


def test_language_model_takes_odd_rows(docs, no_docs):
    found = lm_score.score_documents(docs, docs.where("doc_id IN (6, 8)")).collect()
    assert len(found) == docs.count()
    assert {r.id for r in found if r.score is None} == {0, 1, 2, 3}
    assert lm_score.score_documents(docs, docs.where("false")).where("isnan(score)").isEmpty()
    assert lm_score.score_documents(no_docs, no_docs).isEmpty()


def test_toxicity_learns_pairs_that_no_single_term_tells():
    """Made up: a text is toxic when it holds exactly both or neither of two words."""
    rng = np.random.default_rng(2)
    sides = rng.integers(0, 2, (400, 2))
    texts = [b" ".join([b"insult"] * a + [b"group"] * b + [b"filler"]) for a, b in sides]
    toxic = (sides[:, 0] == sides[:, 1]).astype(int)
    model = toxicity.fit_rows([toxicity.term_buckets(t) for t in texts], toxic, rounds=600, shrink=1e-5)
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in zip(texts, toxic)]) == 1.0


def test_toxicity_finds_a_pair_among_many_terms(spark):
    """Made up: among 6,000 words, one insult tells alone and two words are toxic only together."""
    rng = np.random.default_rng(5)

    def texts(n):
        for i in range(n):
            kind = i % 10
            own = {0: ["insult"], 1: ["zorvik", "quemlot"], 2: ["zorvik"], 3: ["zorvik"], 4: ["quemlot"], 5: ["quemlot"]}
            yield " ".join([*own.get(kind, []), *(f"{x:04d}" for x in rng.integers(6000, size=60))]), int(kind < 2)

    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts(1500))]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    unseen = [(model.score(text.encode()) >= 0.5, toxic) for text, toxic in texts(500)]
    assert np.mean([said == toxic for said, toxic in unseen]) > 0.97


def test_toxicity_on_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(i, int(i >= 8), None) for i in range(11)] + [(0, None, 1), (None, 1, 1)], "doc_id long, toxic int, quality int")
    model = toxicity.fit(toxicity.labelled_texts(docs, labels))
    scores = [r.toxicity for r in toxicity.with_score(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    untrained = toxicity.fit(toxicity.labelled_texts(docs, labels.where("false")))
    assert toxicity.with_score(docs, untrained).where("toxicity > 0.01").isEmpty()
    assert toxicity.with_score(no_docs, model).isEmpty()


def test_raking_meets_all_marginals():
    rng = np.random.default_rng(3)
    levels = [np.repeat(np.arange(4), 6), np.tile(np.arange(6), 4)]
    tokens, targets = rng.uniform(50, 100, 24), [np.full(4, 0.25), np.array([0.1, 0.1, 0.2, 0.2, 0.2, 0.2])]
    fit = mixing.rake(tokens, levels, targets, 0.3 * tokens.sum())
    for level, target in zip(levels, targets):
        assert np.allclose(np.bincount(level, fit.tokens) / (0.3 * tokens.sum()), target, atol=1e-6)
    assert (fit.tokens <= tokens).all()


def test_topics_know_the_mean_of_a_rare_language(spark):
    """Made up: three texts in a language that 6,000 others are not in."""
    rare = ["uno dos tres", "uno dos", "uno cuatro"]
    rows = [(f"w{i % 50} w{i % 7} n{i}", "en") for i in range(6000)] + [(t, "es") for t in rare]
    words = mixing.with_frequencies(spark.createDataFrame(rows, "text string, lang string"), "w")
    model = mixing.fit_topics(words.select("lang", "w.f"))
    for lang in ("en", "es"):
        expected = np.mean([mixing.word_frequencies(t.encode())[0] for t, own in rows if own == lang], axis=0)
        assert np.allclose(model.means[lang], expected, atol=1e-6)
    assert len(model.centres) == mixing.TOPICS


def test_sampled_tokens_meet_the_targets(spark):
    """Made up: four sources of very different size, sampled to equal shares of a third of all tokens."""
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(f"w{x}" for x in rng.integers(300, size=20)), f"s{min(i % 10, 3)}", "en") for i in range(8000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumns(
        {"_mix": F.lit("clash"), "_fit": F.lit("clash"), "_error": F.lit("clash")}
    )
    targets = {"source": {"s0": 0.25, "s1": 0.25, "s2": 0.25, "s3": 0.25}}
    kept = mixing.sample_mix(table, targets=targets, share=0.3, exponents={"topic": 1.0, "lang": 1.0})
    assert kept.columns == table.columns
    held = {r["source"]: r["count"] * 20 for r in kept.groupBy("source").count().collect()}
    total = 8000 * 20 * 0.3
    assert abs(sum(held.values()) - total) < 0.05 * total
    assert all(abs(tokens - total / 4) < 0.1 * total / 4 for tokens in held.values())


def test_mixing_keeps_columns_and_takes_odd_rows(docs, no_docs):
    weighted = mixing.sampling_probabilities(docs)
    assert weighted.count() == docs.count()
    assert all(0 <= r["_mix"].probability <= 1 for r in weighted.collect())
    assert mixing.sample_mix(docs).columns == docs.columns
    assert mixing.sample_mix(no_docs).isEmpty()


def test_digest_of_no_items_is_that_of_an_empty_string(spark, tmp_path):
    from cadenza.llm.queries import benchmark_contamination

    spark.createDataFrame([(1, "clean")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert benchmark_contamination(spark, str(tmp_path)).first().items_sha256 == hashlib.sha256(b"").hexdigest()


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    # Made up for the test: four texts far apart, with repeated and null ids and a column named like a helper.
    a, b, c, d = (" ".join(f"{tag}{i}" for i in range(60)) for tag in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, b), (None, c), (None, c), (7, c), (None, d), (None, d), (9, None), (9, ""), (9, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _row string")
    kept = simhash.keep_one_per_component(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text or "") for r in kept.collect()]
    assert len(found) == 5 and set(found) == {(1, a), (2, b), (7, c), (None, d), (9, "")}
