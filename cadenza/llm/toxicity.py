"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and of their beginnings, hashed into a fixed number of
buckets; beginnings let an insult be known in forms that training never saw.  The score is

    sigmoid(bias + sum_i w_i + sum_{i<j} <v_i, v_j>)

so besides a weight per term, pairs of terms count through their factors.  An
insult that is harmless alone but not beside the mention of a group is learned by
the second sum, which a linear model lacks.

The model is fitted on a bounded sample of labelled rows, first on the terms that tell most
alone.  Terms that tell only together are then found among the texts this fit misjudges, and
a second fit learns them as well.  Scoring runs over every row and whole texts.  Terms that carry no signal end with zero weight and factors,
so scoring touches few of a text's terms.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import word_bytes
from cadenza.session import checkpoint_root

BUCKETS = 1 << 20
#: Lengths in bytes of the word beginnings that are terms beside the word itself.
STEMS = (4, 5, 6, 7)
#: Labelled rows the model is fitted on at most, chosen by a hash of their id.
TRAIN_ROWS = 10_000


def term_buckets(text: bytes | None) -> np.ndarray:
    """The distinct hash buckets of a UTF-8 text's terms."""
    words = set(word_bytes(text))
    hashes = [zlib.crc32(w) for w in words]
    for size in STEMS:
        hashes += [zlib.crc32(stem, size) for stem in {w[:size] for w in words if len(w) > size}]
    return np.unique(np.array(hashes, np.int64) % BUCKETS)


@dataclass(frozen=True)
class ToxicityModel:
    """``slot`` maps a bucket to its row in ``weights`` and ``factors``; row 0 is all zero."""

    bias: float
    slot: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: bytes | None) -> float:
        """Probability that a text is toxic; a text without words gets that of the bias alone."""
        return self.score_buckets(term_buckets(text))

    def score_buckets(self, buckets: np.ndarray) -> float:
        """The same for a text given as its :func:`term_buckets`."""
        at = self.slot[buckets]
        at = at[at > 0]
        v = self.factors[at]
        margin = self.bias + self.weights[at].sum() + 0.5 * (v.sum(0) ** 2 - (v**2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_rows(
    rows: list[np.ndarray],
    labels: np.ndarray,
    rank: int = 4,
    rounds: int = 200,
    rate: float = 0.15,
    shrink: float = 3e-4,
    seed: int = 7,
) -> ToxicityModel:
    """Fit on the bucket sets of labelled texts by proximal gradient steps with AdaGrad rates.

    ``shrink`` is the penalty that pulls weights, and each bucket's factors as a group, to
    exactly zero.
    Without labelled rows of both kinds every score is the share of label 1 (0 if none).
    """
    y = np.asarray(labels, float)
    share = y.mean() if len(y) else 0.0
    bias = float(np.log((share + 1e-9) / (1 - share + 1e-9)))
    slot, empty = np.zeros(BUCKETS, np.int32), np.zeros((1, rank), np.float32)
    if share in (0.0, 1.0):
        return ToxicityModel(bias, slot, np.zeros(1, np.float32), empty)
    buckets = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    common = np.unique(buckets)
    slot[common] = np.arange(1, len(common) + 1)
    term = slot[buckets] - 1
    n, m = len(rows), len(common)
    rng = np.random.default_rng(seed)
    w, v = np.zeros(m), rng.normal(0, 0.05, (m, rank))
    w_seen, v_seen, b_seen = np.full(m, 1e-8), np.full(m, 1e-8), 1e-8
    by_doc = lambda x: np.bincount(doc, x, n)
    by_term = lambda x: np.bincount(term, x, m)
    for _ in range(rounds):
        sums = np.stack([by_doc(v[term, k]) for k in range(rank)], 1)
        squares = by_doc((v**2).sum(1)[term])
        margin = np.clip(bias + by_doc(w[term]) + 0.5 * ((sums**2).sum(1) - squares), -30, 30)
        error = (1 / (1 + np.exp(-margin)) - y) / n
        error_by_term = by_term(error[doc])
        slope = np.stack([by_term((error * sums[:, k])[doc]) for k in range(rank)], 1) - v * error_by_term[:, None]
        b_seen += error.sum() ** 2
        bias -= rate * error.sum() / np.sqrt(b_seen)
        w_seen += error_by_term**2
        step = rate / np.sqrt(w_seen)
        w -= step * error_by_term
        w = np.sign(w) * np.maximum(np.abs(w) - step * shrink, 0)
        v_seen += (slope**2).sum(1)
        step = rate / np.sqrt(v_seen)
        v -= step[:, None] * slope
        size = np.sqrt((v**2).sum(1)) + 1e-12
        v *= np.maximum(1 - step * shrink / size, 0)[:, None]
    live = np.flatnonzero((w != 0) | (v != 0).any(1))
    slot = np.zeros(BUCKETS, np.int32)
    slot[common[live]] = np.arange(1, len(live) + 1)
    weights = np.concatenate([[0.0], w[live]]).astype(np.float32)
    return ToxicityModel(float(bias), slot, weights, np.vstack([empty, v[live]]).astype(np.float32))


def telling_terms(rows: DataFrame, min_docs: int = 3, max_terms: int = 1024) -> list[int]:
    """The buckets whose presence differs most between the labels of ``rows`` (label, buckets), by z-score."""
    n, toxic = rows.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == n:
        return []
    share = toxic / n
    seen = rows.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket")
    seen = seen.agg(F.count("*").alias("docs"), F.sum("label").alias("toxic")).where(F.col("docs") >= min_docs)
    spread = F.sqrt(F.col("docs") * (1 - F.col("docs") / n) * share * (1 - share))
    differs = F.abs(F.col("toxic") - F.col("docs") * share) / spread
    best = seen.where(F.col("docs") < n).orderBy(F.desc(differs), "bucket").limit(max_terms)
    return [row["bucket"] for row in best.collect()]


def misjudged_terms(rows: DataFrame, min_docs: int = 3, max_terms: int = 4096) -> list[int]:
    """The buckets that stand most often in misjudged texts for how common they are.

    ``rows`` are (label, chance, buckets), ``chance`` being the probability a first fit gave.
    """
    wrong = (F.abs(F.col("chance") - F.col("label")) >= 0.5).cast("int")
    seen = rows.select(wrong.alias("wrong"), F.explode("buckets").alias("bucket")).groupBy("bucket")
    seen = seen.agg(F.count("*").alias("docs"), F.sum("wrong").alias("wrong")).where(F.col("wrong") >= min_docs)
    best = seen.orderBy(F.desc(F.col("wrong") / F.sqrt("docs")), "bucket").limit(max_terms)
    return [row["bucket"] for row in best.collect()]


def telling_pairs(
    rows: list[np.ndarray], labels: np.ndarray, chances: np.ndarray, min_docs: int = 3, least: float = 5.0, max_pairs: int = 200
) -> np.ndarray:
    """The buckets of the pairs whose joint presence tells most about what a first fit left unexplained.

    A pair counts by the score test of its interaction: the errors summed over the texts that
    hold both terms, over their expected spread.  Pairs below ``least`` deviations, or in fewer
    than ``min_docs`` misjudged texts, are taken for chance.
    """
    terms = np.unique(np.concatenate([*rows, np.zeros(0, np.int64)])).astype(np.int64)
    errors, spread, wrong = (np.zeros((len(terms), len(terms)), np.float32) for _ in range(3))
    left = (labels - chances).astype(np.float32)
    for start in range(0, len(rows), 1000):
        part = rows[start : start + 1000]
        held = np.zeros((len(part), len(terms)), np.float32)
        for i, buckets in enumerate(part):
            held[i, np.searchsorted(terms, buckets)] = 1
        rest, chance = left[start : start + 1000, None], chances[start : start + 1000, None].astype(np.float32)
        errors += held.T @ (rest * held)
        spread += held.T @ (chance * (1 - chance) * held)
        missed = held[np.abs(rest[:, 0]) >= 0.5]
        wrong += missed.T @ missed
    spread += 1
    np.sqrt(spread, out=spread)
    found = np.abs(errors, out=errors)
    found /= spread
    found[wrong < min_docs] = 0
    one, other = np.nonzero(np.triu(found >= least, 1))
    best = np.argsort(-found[one, other], kind="stable")[:max_pairs]
    return np.union1d(terms[one[best]], terms[other[best]])


def fit(labelled: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on a table of texts with 0/1 labels; rows with a null label are ignored.

    At most ``TRAIN_ROWS`` rows are used, those with the smallest hash of their id (and
    rows that repeat the last one's id).  Only the terms that tell most, alone or in pairs, reach
    the driver.
    """
    checkpoint_root(labelled.sparkSession)

    @F.pandas_udf("array<int>")
    def buckets(texts: pd.Series) -> pd.Series:
        return texts.map(term_buckets)

    known = labelled.where(F.col(label_col).isNotNull())
    order = F.xxhash64(F.col(id_col))
    bound = known.select(order.alias("o")).orderBy("o").limit(TRAIN_ROWS).agg(F.max("o")).first()[0]
    chosen = known.where(order <= bound) if bound is not None else known.where("false")
    rows = chosen.select(
        F.col(label_col).cast("int").alias("label"), buckets(F.col(text_col).cast("binary")).alias("buckets")
    ).checkpoint()

    def holding(table: DataFrame, terms: np.ndarray) -> pd.DataFrame:
        @F.pandas_udf("array<int>")
        def told(found: pd.Series) -> pd.Series:
            return found.map(lambda b: b[np.isin(b, terms)])

        return table.withColumn("buckets", told("buckets")).toPandas()

    def learn(terms: np.ndarray) -> ToxicityModel:
        sample = holding(rows, terms)
        return fit_rows([np.asarray(r, np.int64) for r in sample["buckets"]], sample["label"].to_numpy())

    alone = np.array(telling_terms(rows), np.int32)
    first = learn(alone)

    @F.pandas_udf("double")
    def chance(found: pd.Series) -> pd.Series:
        return found.map(first.score_buckets).astype(float)

    judged = rows.withColumn("chance", chance("buckets"))
    open_terms = np.array(misjudged_terms(judged), np.int32)
    if not len(open_terms):
        return first
    sample = holding(judged, open_terms)
    together = telling_pairs(list(sample["buckets"]), sample["label"].to_numpy(), sample["chance"].to_numpy())
    return learn(np.union1d(alone, together)) if len(np.setdiff1d(together, alone)) else first


def with_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a column between 0 and 1, higher for texts that are likelier toxic.  Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.withColumn(score_col, score(F.col(text_col).cast("binary")))


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Texts of labelled documents: (doc_id, text, toxic).

    Only as many label rows as the fit can use are joined, so the texts of a large
    corpus are not shuffled.  A document with several label rows appears once for each.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).select(id_col, "toxic")
    few = known.orderBy(F.xxhash64(id_col), "toxic").limit(TRAIN_ROWS)
    return docs.select(id_col, "text").join(F.broadcast(few), id_col)
