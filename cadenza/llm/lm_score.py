"""Cross-entropy difference: how much more a document resembles a target corpus than the whole one.

Two models of word pairs share one vocabulary, every word of the corpus.  One is counted
over the target documents and one over all documents, with the second's counts scaled to
the first's size.  A document's score is the mean over its words and its end of (loss under
the target model - loss under the background model); lower is closer to the target.  Its own
words are taken out of the counts first, so no document is scored by a model that has seen it.

The counts grow with the corpus, so no task and no broadcast holds them all:

1. Texts are written as blocks of a few megabytes, each with its own list of words.
2. Every block sends the counts of its words and word pairs, packed, to shards of the
   counts' key range; a shard adds them up and answers each block with the totals.
3. Every block scores its documents with the totals it got.

A word pair reaches its shard once a block however often it stands there, so no key is hot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import word_bytes
from cadenza.session import scratch_path

#: Bytes of text in a block; one longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Words of the corpus for each shard of the counts.
SHARD_WORDS = 2_000_000
#: Words and pairs are counted by hashes of this many bits; of n different ones, a share of n / 2**48 is confused.
KEY_BITS = 48
#: Stands between documents as a word of its own.
END = np.uint64(0x9E3779B97F4A7C15)
#: How many observations of a word the next simpler estimate weighs as much as.
STRENGTH = 10.0


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers compressed with equal-ranking bytes side by side, so that leading zeros take no room."""
    return zlib.compress(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def index_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, the place in them of each word in order, and the words of each text.

    A text with words ends with ``END``, which counts as one of them.
    """
    found = [word_bytes(text) for text in texts]
    sizes = np.array([len(words) + bool(words) for words in found], np.int64)
    codes, distinct = pd.factorize(np.array([*chain.from_iterable((*words, b"") for words in found if words)], object))
    hashes = pd.util.hash_array(distinct) if len(distinct) else np.zeros(0, np.uint64)
    vocabulary, place = np.unique(np.where(distinct == b"", END, hashes).astype(np.uint64), return_inverse=True)
    return vocabulary, place[codes], sizes


def gram_keys(vocabulary: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys of words and pairs, and the place in them of each word and of each pair it ends."""
    word = vocabulary[index]
    before = np.concatenate([[END], word])[:-1]
    pair = (before * np.uint64(0xD6E8FEB86659FD93) + word) * np.uint64(0xA0761D6478BD642F)
    keys, place = np.unique(np.concatenate([word, pair]) >> np.uint64(64 - KEY_BITS), return_inverse=True)
    return keys, place[: len(word)], place[len(word) :]


def own_counts(place: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each word or pair, how often it stands in its own document."""
    _, where, count = np.unique(doc * (place.max(initial=0) + 1) + place, return_inverse=True, return_counts=True)
    return count[where]


def losses(word: np.ndarray, context: np.ndarray, pair: np.ndarray, total: np.ndarray, base: np.ndarray | float) -> np.ndarray:
    """Loss in bits of each word after its context, from the counts of the word, the context and the pair.

    The pair's estimate is smoothed towards the word's, and that towards ``base``.
    """
    single = (word + STRENGTH * base) / (total + STRENGTH)
    return -np.log2((pair + STRENGTH * single) / (context + STRENGTH))


def _write_blocks(docs: DataFrame, path: str) -> None:
    """Write ``docs`` (id, text, target) as blocks; the written copy fixes which document is in which block."""
    id_type = docs.schema["id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            length = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(np.cumsum(length, dtype=np.int64) // BLOCK_BYTES, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(length)]):
                rows = batch.slice(start, end - start)
                vocabulary, index, sizes = index_words(rows["text"].to_pylist())
                target = rows["target"].to_numpy(zero_copy_only=False)
                ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), pa.concat_arrays([rows["id"]]))
                packed = [pa.array([pack(a)], pa.binary()) for a in (vocabulary, index, sizes, target)]
                counts = [pa.array([int(n)], pa.int64()) for n in (number, len(index), sizes[target].sum())]
                yield pa.RecordBatch.from_arrays(
                    [*counts, ids, *packed],
                    ["block", "n_words", "n_target", "ids", "vocabulary", "index", "sizes", "target"],
                )
                number += 1

    schema = f"block bigint, n_words bigint, n_target bigint, ids array<{id_type}>, vocabulary binary, index binary, sizes binary, target binary"
    docs.mapInArrow(blocks, schema).write.parquet(path)


def _totals(blocks: DataFrame, shards: int) -> DataFrame:
    """(block, shard, target, total): corpus-wide counts of each block's keys, in the order of the keys."""
    width = (1 << KEY_BITS) // shards + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.slice(i, 1).to_pylist() for batch in batches for i in range(len(batch))):
            keys, word, pair = gram_keys(unpack(row["vocabulary"]), unpack(row["index"]))
            marked = np.repeat(unpack(row["target"]), unpack(row["sizes"]).astype(np.int64)).astype(bool)
            both = np.concatenate([word, pair])
            total = np.bincount(both, minlength=len(keys))
            target = np.bincount(both[np.tile(marked, 2)], minlength=len(keys))
            shard, first = np.unique(keys // np.uint64(width), return_index=True)
            parts = [slice(a, b) for a, b in zip(first, [*first[1:], len(keys)])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shard.astype(np.int64)),
                    pa.array([row["block"]] * len(shard), pa.int64()),
                    pa.array([pack(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                    pa.array([pack(target[p]) for p in parts], pa.binary()),
                    pa.array([pack(total[p]) for p in parts], pa.binary()),
                ],
                ["shard", "block", "keys", "target", "total"],
            )

    def add_up(pieces: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k), dtype=np.uint64) for k in pieces["keys"].to_pylist()]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        sums = {}
        for name in ("target", "total"):
            counts = np.concatenate([unpack(c) for c in pieces[name].to_pylist()])
            everywhere = np.bincount(place, counts)[place]
            sums[name] = pa.array([pack(part) for part in np.split(everywhere, ends)], pa.binary())
        return pa.table({"block": pieces["block"], "shard": pieces["shard"], **sums})

    sent = blocks.select("block", "vocabulary", "index", "sizes", "target").mapInArrow(
        send, "shard bigint, block bigint, keys binary, target binary, total binary"
    )
    return sent.groupBy("shard").applyInArrow(add_up, "block bigint, shard bigint, target binary, total binary")


def score_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, target_loss, background_loss, score) for every row of ``docs``.

    ``target`` holds the ids of the target documents.  Texts without words, null ones
    included, have null losses and scores.  Repeated rows are counted and scored each
    time.  Without target texts the target model gives every word the same chance.
    """
    spark = docs.sparkSession
    ids = target.select(F.col(id_col).alias("_target_id")).where("_target_id IS NOT NULL").distinct()
    # The ids grow with the documents, so they are joined by a shuffle at every size.
    marked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(
        ids.hint("merge"), F.col("id") == F.col("_target_id"), "left"
    )
    path = scratch_path(spark, "word-blocks")
    _write_blocks(marked.select("id", "text", F.col("_target_id").isNotNull().alias("target")), path)
    blocks = spark.read.parquet(path)
    n_words, n_target = (n or 0 for n in blocks.agg(F.sum("n_words"), F.sum("n_target")).first())
    scale = n_target / n_words if n_target else 1.0
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        row = block.select(["vocabulary", "index", "sizes", "target"]).to_pylist()[0]
        sizes, marked = unpack(row["sizes"]).astype(np.int64), unpack(row["target"]).astype(np.int64)
        _, word, pair = gram_keys(unpack(row["vocabulary"]), unpack(row["index"]))
        doc = np.repeat(np.arange(len(sizes)), sizes)
        first = np.cumsum(sizes)[sizes > 0] - sizes[sizes > 0]
        before = np.concatenate([word[-1:], word])[:-1]  # every text is preceded by an end, as the last word is
        own = {"word": own_counts(word, doc), "pair": own_counts(pair, doc)}
        own["before"] = np.concatenate([own["word"][-1:], own["word"]])[:-1]
        own["before"][first] = 1  # a text holds one end
        pieces = totals.sort_by("shard")
        found = []
        for name, share, factor in (("target", marked[doc], 1.0), ("total", 1, scale)):
            counts = np.concatenate([np.zeros(0), *(unpack(c) for c in pieces[name].to_pylist())])
            rest = [factor * (counts[at] - share * own[of]) for at, of in ((word, "word"), (before, "before"), (pair, "pair"))]
            size = (n_target if name == "target" else n_words) - share * sizes[doc]
            found.append(losses(*rest, factor * size, 1.0 / max(n_words, 1)))
        with np.errstate(invalid="ignore"):
            mean = [np.bincount(doc, loss, len(sizes)) / sizes for loss in found]
        column = lambda values: pa.array(values, pa.float64(), from_pandas=True)
        return pa.table(
            {
                "id": block["ids"].combine_chunks().flatten(),
                "n_words": pa.array(np.maximum(sizes - 1, 0)),
                "target_loss": column(mean[0]),
                "background_loss": column(mean[1]),
                "score": column(mean[0] - mean[1]),
            }
        )

    totals = _totals(blocks, max(1, -(-n_words // SHARD_WORDS)))
    return (
        blocks.select("block", "ids", "vocabulary", "index", "sizes", "target")
        .groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score, f"id {id_type}, n_words bigint, target_loss double, background_loss double, score double")
    )
