"""Exact top-k search by inner product over integer term weights.

Every query is scored against every row.  Both sides are cut into blocks of bounded
size, and each pair of blocks is one group: its candidates become posting lists (for
each term the rows that have it, with their weights), and each term of a batch of
queries adds its weighted postings to dense score arrays.  A partition selection keeps
each query's best rows of the block, and the blocks' results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
#: Queries scored at once, so that a block's score arrays stay in the processor's cache.
BATCH = 64


def _matrix(weights: pd.Series, terms: int) -> np.ndarray:
    out = np.zeros((len(weights), terms), np.int64)
    for row, values in zip(out, weights):
        row[: len(values)] = values
    return out


def best_of_block(query_ids, queries: np.ndarray, ids, rows: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows (fewer if there are fewer), ties to the smaller id, without rows of its own id."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    # Narrow sums are faster; they are used when no sum can leave their range.
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    kind = np.int32 if bound < 2**31 - 1 else np.int64
    lowest, queries, rows = np.iinfo(kind).min, queries.astype(kind), rows.astype(kind)
    postings = [(np.flatnonzero(column), column[column != 0][:, None]) for column in rows.T]
    found = []
    for start in range(0, len(queries), BATCH):
        batch = queries[start : start + BATCH]
        scores = np.zeros((len(rows), len(batch)), kind)
        for (at, weight), factor in zip(postings, batch.T):
            if factor.any():
                scores[at] += weight * factor
        for query_id, row in zip(query_ids[start : start + BATCH], np.ascontiguousarray(scores.T)):
            row[ids == query_id] = lowest
            least = np.partition(row, -k)[-k] if len(row) > k else lowest
            top = np.flatnonzero((row >= least) & (row > lowest))
            top = top[np.argsort(-row[top].astype(np.int64), kind="stable")[:k]]
            found.append(pd.DataFrame({"query_id": query_id, "id": ids[top], "score": row[top].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")


def top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score) of each query's ``k`` best rows, ranks from 1.

    Both tables have id bigint and weights array<bigint>, position by position a term.
    Shorter arrays lack the later terms.  Rows with a null id, null weights or a null
    weight take no part.  Repeated rows count once.  A query never finds its own id.
    Scores and their partial sums must fit a bigint.
    """
    usable = "id IS NOT NULL AND weights IS NOT NULL AND NOT exists(weights, w -> w IS NULL)"
    queries, rows = (t.select("id", "weights").where(usable).distinct() for t in (queries, rows))
    n_queries, n_rows, terms = (
        queries.count(),
        *rows.agg(F.count("*"), F.coalesce(F.max(F.size("weights")), F.lit(0))).first(),
    )
    terms = max(terms, queries.agg(F.max(F.size("weights"))).first()[0] or 0)
    query_blocks, row_blocks = math.ceil(n_queries / QUERY_BLOCK) or 1, math.ceil(n_rows / CANDIDATE_BLOCK) or 1

    def blocked(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "weights"), F.lit(own_blocks)).alias(own)
        return table.select("id", "weights", block, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return best_of_block(
            left["id"].to_numpy(), _matrix(left["weights"], terms), right["id"].to_numpy(), _matrix(right["weights"], terms), k
        )

    left = blocked(queries, "q", query_blocks, "r", row_blocks).withColumn("r", F.col("r").cast("long"))
    right = blocked(rows, "r", row_blocks, "q", query_blocks).withColumn("q", F.col("q").cast("long"))
    best = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def integer_weights(vectors: DataFrame, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, weights): each component x as floor(scale * x).  Vectors with a null or non-finite component are left out."""
    as_double = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.transform(as_double, lambda x: F.floor(x * scale)).alias("weights")
    )
