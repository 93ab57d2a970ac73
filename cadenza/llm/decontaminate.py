"""Benchmark decontamination: find test passages inside training documents.

An item's windows are its runs of ``size`` consecutive words; an item of fewer
words is one window.  A document word is hit when it lies in any occurrence of a
window.  Only Spark expressions are used.

Looking up every run of words of a large corpus is not needed.  A run of ``size``
words always covers one of the document's aligned blocks of ``(size + 1) // 2``
words, so only the hashes of those blocks are probed against the hashes of all
blocks inside windows.  Around each block found, every possible window is then
compared word for word.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import ascii_lower, free_name, words

WINDOW_WORDS = 10
#: The set of block hashes is broadcast up to this many rows (16 bytes each), and joined by a shuffle beyond.
BROADCAST_ROWS = 2_000_000
#: The characters that separate words, and pieces of a text made of a word and what follows it.
_PIECES = r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def _joined(of: Column, start, length) -> Column:
    return F.array_join(F.slice(of, start, length), " ")


def _block_hash(text: Column) -> Column:
    # lower() also changes letters outside A-Z.  That only lets more blocks through to the exact comparison.
    return F.xxhash64(F.lower(text))


def item_windows(benchmark: DataFrame, size: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, words, window): every distinct window of every item, with its number of words."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(ascii_lower(F.col(text_col))).alias("w"))
    last = F.greatest(F.size("w") - size, F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: _joined(F.col("w"), i + 1, F.lit(size)))
    return (
        items.where(F.size("w") > 0)
        .select("item", F.least(F.size("w"), F.lit(size)).alias("words"), F.explode(windows).alias("window"))
        .distinct()
    )


def _occurrences(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """(id, digest, start, words, item): where windows of exactly ``size`` words occur in documents."""
    block = (size + 1) // 2
    window_words = F.split("window", " ")
    inside = F.transform(
        F.sequence(F.lit(0), F.lit(size - block)), lambda i: _block_hash(_joined(window_words, i + 1, F.lit(block)))
    )
    hashes = windows.select(F.explode(inside).alias("block")).distinct()
    if hashes.count() <= BROADCAST_ROWS:
        hashes = F.broadcast(hashes)

    def around(k: Column) -> Column:
        """Block k: its hash, and the words of all windows that cover it."""
        first = F.greatest(k * block - (size - block), F.lit(0))
        return F.struct(
            _block_hash(_joined(F.col("w"), k * block + 1, F.lit(block))).alias("block"),
            first.alias("first"),
            _joined(F.col("w"), first + 1, k * block + size - first).alias("near"),
        )

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size("w") / block).cast("int") - 1), around)
    found = (
        docs.where(F.size("w") >= size)
        .select("id", "digest", F.explode(blocks).alias("at"))
        .select("id", "digest", "at.*")
        .join(hashes, "block", "left_semi")
        .select("id", "digest", "first", F.split(ascii_lower(F.col("near")), " ").alias("near"))
    )
    starts = F.transform(
        F.sequence(F.lit(0), F.size("near") - size),
        lambda i: F.struct((F.col("first") + i).alias("start"), _joined(F.col("near"), i + 1, F.lit(size)).alias("window")),
    )
    candidates = found.where(F.size("near") >= size).select("id", "digest", F.explode(starts).alias("c"))
    return candidates.select("id", "digest", "c.*").join(windows, "window").select("id", "digest", "start", "words", "item")


def _spans(runs: Column) -> Column:
    """Sorted (start, end) runs merged where they touch or overlap; ends are exclusive."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, run: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(last.isNull() | (run["start"] > last["end"]), F.array_append(done, run)).otherwise(
            F.array_append(F.slice(done, 1, F.size(done) - 1), grown)
        )

    return F.aggregate(runs, none, add)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Per row of ``docs``: (id, digest, n_words, spans, items).

    ``spans`` are the hit words as merged (start, end) word positions, ``items`` the
    ids (as strings, sorted) of the items whose windows occur.  ``digest`` is the
    xxhash64 of the text: rows are told apart by id and digest, so null and repeated
    ids are safe.  Null and empty texts have no words and no hits.  Items without an
    id mark words but are not listed.  ``benchmark`` texts may be null or repeated.
    Other columns of both tables are ignored.
    """
    text = F.col(text_col)
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), words(text).alias("w"))
    windows = item_windows(benchmark, size, item_col, "text")
    lengths = sorted(row["words"] for row in windows.select("words").distinct().collect())
    hits = source.where("false").selectExpr("id", "digest", "0L AS start", "0 AS words", "'' AS item")
    for length in lengths:
        hits = hits.unionByName(_occurrences(source, windows.where(F.col("words") == length), length))
    run = F.struct(F.col("start").cast("int").alias("start"), (F.col("start") + F.col("words")).cast("int").alias("end"))
    per_doc = hits.groupBy(F.col("id").alias("hit_id"), F.col("digest").alias("hit_digest")).agg(
        F.sort_array(F.collect_set(run)).alias("runs"), F.sort_array(F.collect_set("item")).alias("items")
    )
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest"))
    return (
        source.select("id", "digest", F.size("w").cast("long").alias("n_words"))
        .join(per_doc, same, "left")
        .select(
            "id",
            "digest",
            "n_words",
            F.coalesce(_spans("runs"), F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = WINDOW_WORDS,
    drop_documents: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without benchmark passages, columns unchanged, whatever their names.

    Drops documents that hold any window, or with ``drop_documents=False`` cuts the
    hit words, and the separators after them, out of their texts.
    """
    found = find_contamination(docs, benchmark, size, id_col, text_col).where(F.size("spans") > 0)
    hit_id, digest, spans = (free_name(docs, name) for name in ("_hit_id", "_hit_digest", "_hit_spans"))
    found = found.select(F.col("id").alias(hit_id), F.col("digest").alias(digest), F.col("spans").alias(spans))
    found = found.dropDuplicates([hit_id, digest]).hint("merge")  # grows with the documents
    same = docs[id_col].eqNullSafe(F.col(hit_id)) & (F.xxhash64(docs[text_col]) == F.col(digest))
    if drop_documents:
        return docs.join(found, same, "left_anti")
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(_PIECES), F.lit(0))
    lead = F.when(F.col(text_col).rlike(r"^[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), 0).otherwise(1)
    kept = F.filter(
        pieces,
        lambda _, i: ~F.exists(spans, lambda s: (i - lead >= s["start"]) & (i - lead < s["end"])),
    )
    cut = F.when(F.col(spans).isNull(), F.col(text_col)).otherwise(F.array_join(kept, ""))
    return docs.join(found, same, "left").withColumn(text_col, cut).select(docs.columns)
