"""Mix documents so that their tokens follow target shares of source, language and topic.

Tokens are summed per cell (source, language, topic).  Iterative proportional
fitting scales the cells until the sums over each dimension meet that dimension's
targets.  A cell's fitted tokens over its present tokens is the probability with
which each of its documents is sampled.

Documents have no topic of their own, so topics are found as clusters of hashed word
frequencies.  Frequencies are taken relative to the mean of the document's language, else
clusters would repeat the languages and their targets would conflict.  Means and centres are
those of all documents, so rare languages have their own too.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import free_name, small_batches, word_bytes
from cadenza.session import checkpoint_root, scratch_path

WORD_BUCKETS = 128
TOPICS = 8
#: Cells the fit accepts.  The number of sources, languages and topics doesn't grow with the documents; more is an error.
MAX_CELLS = 200_000
DIMENSIONS = ("source", "lang", "topic")


def word_frequencies(text: bytes | None) -> tuple[np.ndarray, int]:
    """Square roots of a text's word frequencies over hash buckets, of length 1 or 0 without words, and its number of words."""
    found = word_bytes(text)
    counts = np.bincount(np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % WORD_BUCKETS, minlength=WORD_BUCKETS)
    return np.sqrt(counts / max(len(found), 1)), len(found)


@dataclass(frozen=True)
class TopicModel:
    """Mean word frequencies of each language, and topic centres around them."""

    means: dict[str | None, np.ndarray]
    centres: np.ndarray

    def around_mean(self, frequencies: pd.Series, languages: pd.Series) -> np.ndarray:
        """Each row's frequencies less the mean of its language."""
        means = np.array([self.means[lang] for lang in languages]).reshape(len(languages), WORD_BUCKETS)
        return np.array(frequencies.tolist()).reshape(means.shape) - means

    def topics(self, frequencies: pd.Series, languages: pd.Series) -> np.ndarray:
        """The nearest centre of each row."""
        return ((self.centres**2).sum(1) - 2 * self.around_mean(frequencies, languages) @ self.centres.T).argmin(1)


def with_frequencies(docs: DataFrame, name: str, text_col: str = "text") -> DataFrame:
    """``docs`` with struct<f, tokens> in column ``name``: the text's word frequencies and number of words.

    The result is stored, so that no later step splits the texts again.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("f array<float>, tokens bigint")
    def frequencies(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([word_frequencies(text) for text in texts], columns=["f", "tokens"])

    path = scratch_path(docs.sparkSession, "mix-words")
    docs.withColumn(name, frequencies(F.col(text_col).cast("binary"))).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def fit_topics(frequencies: DataFrame, topics: int = TOPICS) -> TopicModel:
    """Language means and topic centres over all rows of ``frequencies`` (lang, f); no rows have the single topic 0."""
    checkpoint_root(frequencies.sparkSession)

    @F.pandas_udf("array<double>")
    def centred(rows: pd.Series, languages: pd.Series) -> pd.Series:
        return pd.Series(list(model.around_mean(rows, languages)))

    found = frequencies.groupBy("lang").agg(Summarizer.mean(array_to_vector("f")).alias("mean")).collect()
    model = TopicModel({row["lang"]: row["mean"].toArray() for row in found}, np.zeros((1, WORD_BUCKETS)))
    if not found:
        return model
    points = frequencies.select(array_to_vector(centred("f", "lang")).alias("features"))
    return TopicModel(model.means, np.array(KMeans(k=topics, seed=1, maxIter=20).fit(points).clusterCenters()))


@dataclass(frozen=True)
class Fit:
    """Fitted tokens of each cell, and the largest distance of a marginal from its target share."""

    tokens: np.ndarray
    error: float


def rake(tokens: np.ndarray, levels: list[np.ndarray], targets: list[np.ndarray], total: float, rounds: int = 500) -> Fit:
    """Iterative proportional fitting of cell ``tokens`` to marginal target shares.

    ``levels[d][c]`` is the level of cell c in dimension d, and ``targets[d]`` the
    share of each level.  No cell gets more than its tokens, since a document is
    sampled at most once.  Where targets can't all be met, the nearest reached
    fit and its error are returned.
    """
    fitted = tokens * (total / max(tokens.sum(), 1e-12))
    error = 0.0
    for _ in range(rounds):
        error = 0.0
        for level, target in zip(levels, targets):
            now = np.bincount(level, fitted, len(target))
            error = max(error, np.abs(now / total - target).max(initial=0.0))
            scale = np.divide(target * total, now, out=np.zeros(len(target)), where=now > 0)
            fitted = np.minimum(fitted * scale[level], tokens)
        if error < 1e-9:
            break
    return Fit(fitted, error)


def tempered(sums: np.ndarray, exponent: float) -> np.ndarray:
    """Shares after raising each level's tokens to ``exponent``: 1 keeps them, 0 makes all levels equal."""
    raised = np.where(sums > 0, sums, 0.0) ** exponent * (sums > 0)
    return raised / max(raised.sum(), 1e-12)


def reachable(shares: np.ndarray, tokens: np.ndarray, total: float, most: float = 0.9) -> np.ndarray:
    """``shares`` of ``total``, where no level is asked for over ``most`` of its tokens and the others fill in."""
    limit = np.maximum(most * tokens, tokens * min(1.0, total / max(tokens.sum(), 1e-12))) / max(total, 1e-12)
    shares, full = shares / max(shares.sum(), 1e-12), np.zeros(len(shares), bool)
    while (over := (shares > limit) & ~full).any():
        full |= over
        shares = np.where(full, limit, shares)
        rest = shares[~full].sum()
        if rest <= 0:
            break
        shares[~full] *= max(1 - limit[full].sum(), 0.0) / rest
    return shares


def sampling_probabilities(
    docs: DataFrame,
    exponents: dict[str, float] | None = None,
    targets: dict[str, dict] | None = None,
    share: float = 0.5,
    text_col: str = "text",
    name: str = "_mix",
) -> DataFrame:
    """``docs`` with struct<topic, tokens, probability, error> in column ``name``, which ``docs`` must not have.

    ``targets`` gives the share of each level of a dimension; levels not named get 0.
    A share that a level has too few tokens for is lowered and the others rise.
    A dimension without targets is tempered by its exponent (0.5 by default), which
    lifts small levels and lowers a level that holds much of the corpus.  ``share`` is
    the part of all tokens to sample.  Null sources and languages are levels of their
    own.  Texts without words have no tokens and get ``share`` as probability.
    Repeated rows stay repeated, and other columns may have any name.
    """
    words = with_frequencies(docs, name, text_col)
    source, lang = F.col("source").cast("string"), F.col("lang").cast("string")
    model = fit_topics(words.select(lang.alias("lang"), F.col(f"{name}.f").alias("f")))
    topic_of = F.pandas_udf(lambda f, languages: pd.Series(model.topics(f, languages)), "int")
    assigned = words.withColumn(name, F.struct(topic_of(f"{name}.f", lang).alias("topic"), f"{name}.tokens"))
    cell = [source.alias("c0"), lang.alias("c1"), F.col(f"{name}.topic").alias("c2")]
    cells = assigned.groupBy(*cell).agg(F.sum(f"{name}.tokens").alias("tokens")).limit(MAX_CELLS + 1).toPandas()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of source, language and topic")
    tokens = cells["tokens"].to_numpy(float)
    levels, shares, total = [], [], share * tokens.sum()
    for dimension, column in zip(DIMENSIONS, ("c0", "c1", "c2")):
        level, values = pd.factorize(cells[column], use_na_sentinel=False)
        asked, held = (targets or {}).get(dimension), np.bincount(level, tokens, len(values))
        if asked is None:
            wanted = tempered(held, (exponents or {}).get(dimension, 0.5))
        else:
            wanted = np.array([asked.get(None if pd.isna(v) else v, 0.0) for v in values], float)
        shares.append(reachable(wanted, held, total))
        levels.append(level)
    fit = rake(tokens, levels, shares, total)
    rates = np.divide(fit.tokens, tokens, out=np.full(len(tokens), share), where=tokens > 0)
    rows = [
        (None if pd.isna(a) else a, None if pd.isna(b) else b, int(c), float(p), float(fit.error))
        for a, b, c, p in zip(cells["c0"], cells["c1"], cells["c2"], rates)
    ]
    spark = docs.sparkSession
    fit_name = free_name(assigned, "_fit")
    fitted = spark.createDataFrame(rows, "c0 string, c1 string, c2 int, probability double, error double")
    fitted = fitted.select(F.struct("*").alias(fit_name))
    of_fit = lambda field: F.col(f"{fit_name}.{field}")
    on = source.eqNullSafe(of_fit("c0")) & lang.eqNullSafe(of_fit("c1")) & (F.col(f"{name}.topic") == of_fit("c2"))
    full = F.struct(f"{name}.topic", f"{name}.tokens", of_fit("probability"), of_fit("error"))
    return assigned.join(F.broadcast(fitted), on).withColumn(name, full).drop(fit_name)


def is_sampled(probability: Column, *key: Column, seed: int = 11) -> Column:
    """Whether a row is in the sample.  It depends on the row's key alone, so reruns sample alike."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11)
    return bits / float(1 << 53) < probability


def sample_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The sampled rows of ``docs``, columns unchanged.  Equal rows are sampled together; columns may have any name."""
    name = free_name(docs, "_mix")
    weighted = sampling_probabilities(docs, text_col=text_col, name=name, **options)
    return weighted.where(is_sampled(F.col(f"{name}.probability"), F.col(id_col), F.col(text_col))).drop(name)
