"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are integer inner products.  Anchors and candidates are cut into blocks of bounded
size and every pair of blocks is one group, whose scores come from Strassen's recursive
matrix product on int64 tiles.  Each group keeps small heaps, and the heaps of all groups merge:

1. Positive heaps: the best other rows with the anchor's own label.
2. Window heaps: per positive, the best rows of other labels within the wanted share of its score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANCHOR_BLOCK = 32_768
CANDIDATE_BLOCK = 4_096
#: Anchors multiplied at once, which bounds the score tile a task holds.
TILE = 256
#: Matrices with a side this short are multiplied directly.
SMALL_SIDE = 16
_NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by seven half-size products per level.

    Odd sides are padded with a zero row or column.  Sums that leave the range of int64
    on the way wrap around and back, so only the result itself has to fit.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= SMALL_SIDE:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = (side // 2 for side in (a.shape[0], *b.shape))
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c], out[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    out[r:, :c], out[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


def heap(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores of each row; ties go to the earlier column."""
    width = scores.shape[1]
    # A score and its column make one number, so no two are equal.
    keys = np.where(allowed, scores * width + np.arange(width - 1, -1, -1), _NONE)
    best = np.argpartition(keys, width - k, axis=1)[:, width - k :] if width > k else np.tile(np.arange(width), (len(keys), 1))
    row, place = np.nonzero(np.take_along_axis(keys, best, axis=1) != _NONE)
    return row, best[row, place]


def _dense(weights: pd.Series, terms: int) -> np.ndarray:
    out = np.zeros((len(weights), terms), np.int64)
    for row, values in zip(out, weights):
        row[: len(values)] = values
    return out


def _over_blocks(anchors: DataFrame, rows: DataFrame, terms: int, keep: Callable, schema: str) -> DataFrame:
    """Run ``keep(anchor tile, candidates, their scores)`` for every pair of blocks; candidates come in id order."""
    anchor_blocks = math.ceil(anchors.count() / ANCHOR_BLOCK) or 1
    row_blocks = math.ceil(rows.count() / CANDIDATE_BLOCK) or 1

    def blocked(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own)
        columns = [F.col(name).alias(name) for name in table.columns]  # new columns, so both sides may come from one table
        return table.select(*columns, block, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<long>")).alias(other))

    def score(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[pd.DataFrame]:
        right = right.sort_values("id", ignore_index=True)
        candidates = np.ascontiguousarray(_dense(right["weights"], terms).T)
        for start in range(0, len(left) if len(right) else 0, TILE):
            tile = left.iloc[start : start + TILE].reset_index(drop=True)
            yield keep(tile, right, strassen(_dense(tile["weights"], terms), candidates))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = list(score(left, right))
        return pd.concat(found) if found else pd.DataFrame(columns=[part.split()[0] for part in schema.split(", ")])

    left = blocked(anchors, "a", anchor_blocks, "r", row_blocks)
    right = blocked(rows, "r", row_blocks, "a", anchor_blocks)
    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInPandas(search, schema)


def _merged(heaps: DataFrame, owner: list[str], score: str, row: str, k: int) -> DataFrame:
    """The ``k`` best rows of each owner over the heaps of all blocks, with their rank from 1."""
    order = Window.partitionBy(*owner).orderBy(F.desc(score), row)
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100)
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has id bigint, label (an integer) and weights array<bigint>; ``is_anchor``
    is a condition on id.  An anchor's positives are its best other rows of the same label.
    Per positive, the best rows of other labels are returned whose score is within ``share``
    percent of the positive's.  Ties go to the smaller id.

    Rows with a null id, label, vector or weight take no part.  Repeated rows count once; of
    different rows with one id only the smallest by label and weights counts.  Shorter vectors
    lack the later dimensions.  Scores times 4,096 must fit a bigint, and so must 100 times a score.
    """
    usable = "id IS NOT NULL AND label IS NOT NULL AND weights IS NOT NULL AND NOT exists(weights, w -> w IS NULL)"
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), "weights")).alias("row")
    rows = rows.where(usable).groupBy("id").agg(one).select("id", "row.*")
    anchors = rows.where(is_anchor)
    terms = rows.agg(F.max(F.size("weights"))).first()[0] or 0
    least, most = share

    def best_positives(tile: pd.DataFrame, right: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        same = tile["label"].to_numpy()[:, None] == right["label"].to_numpy()
        other = tile["id"].to_numpy()[:, None] != right["id"].to_numpy()
        at, column = heap(scores, same & other, positives)
        ids = tile["id"].to_numpy()[at], right["id"].to_numpy()[column]
        return pd.DataFrame({"anchor_id": ids[0], "positive_id": ids[1], "positive_score": scores[at, column]})

    def best_negatives(tile: pd.DataFrame, right: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        differs, found = tile["label"].to_numpy()[:, None] != right["label"].to_numpy(), []
        for place in range(positives):
            own = np.flatnonzero(tile["positive_ids"].str.len() > place)
            ids = np.array([tile["positive_ids"][i][place] for i in own], np.int64)
            bound = np.array([tile["positive_scores"][i][place] for i in own], np.int64)[:, None]
            near = (least * bound <= 100 * scores[own]) & (100 * scores[own] <= most * bound)
            at, column = heap(scores[own], near & differs[own], negatives)
            found.append(
                pd.DataFrame(
                    {
                        "anchor_id": tile["id"].to_numpy()[own[at]],
                        "positive_id": ids[at],
                        "positive_score": bound[at, 0],
                        "negative_id": right["id"].to_numpy()[column],
                        "negative_score": scores[own[at], column],
                    }
                )
            )
        return pd.concat(found)

    heaps = _over_blocks(anchors, rows, terms, best_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = _merged(heaps, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("best")
    )
    chosen = chosen.select("id", F.col("best.positive_id").alias("positive_ids"), F.col("best.positive_score").alias("positive_scores"))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    windows = _over_blocks(anchors.join(chosen, "id"), rows, terms, best_negatives, schema)
    return _merged(windows, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
