"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Plain banding needs fresh hashes for every table.  Here two small collections of bands are
hashed once, and every pair of a band from the first and one from the second forms the key of
a table, so ``BANDS`` squared tables cost only twice ``BANDS`` bands of hashes.

1. Texts with equal shingle sets become one node, so exact copies cost one row.
2. Nodes that share a table key are candidates.  Each bucket compares its nodes with its first
   one.  Links found that way join large groups of near-copies without listing their pairs.
3. Buckets that still hold several groups look at the shingles that no other open node has.  They
   limit how alike a node can be to any other, which settles most nodes without a comparison.
   The rest is compared with the bucket's most shared node, and then across groups.  Parity
   sketches rule out nearly every pair below the threshold there, and never one above it.
4. All candidates first compare short sketches, and then the full shingle sets of both texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.graph import component_labels
from cadenza.llm.text import small_batches
from cadenza.session import scratch_path

#: Bands per collection and hashes per band.  A pair with 0.85 of its shingles in common misses
#: all tables with a probability of 0.000015, and one with 0.9 in common with one of 0.00000008.
BANDS, WIDTH = 16, 4
HASHES = 2 * BANDS * WIDTH
#: Sketches keep two bits of every hash.  Two texts with 0.85 in common differ in 19 of them on
#: average, and in more than this many with a probability under one in a million.
MOST_BITS = 60
#: Bits of a parity sketch.  Sets that differ in up to a few hundred shingles are told apart well.
PARITY_BITS = 1024
_FACTORS = np.random.default_rng(13).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, size: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text of
    fewer words than a shingle is one shingle; one without words has an empty set.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    grams = zip(*(words[i:] for i in range(size)))
    return np.unique(np.fromiter((digest(join(gram)) for gram in grams), np.uint64, len(words) - size + 1))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        np.minimum(lowest, (_FACTORS[:, None] * shingles[start : start + 1024]).min(axis=1), out=lowest)
    return lowest


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, digest, first, second, bits): set size and identity, both band collections, and the short sketch."""

    @F.pandas_udf("n_shingles long, digest binary, first array<long>, second array<long>, bits array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, size)
            low = minima(shingles)
            bands = [xxhash.xxh64_intdigest(band.tobytes(), i) for i, band in enumerate(low.reshape(-1, WIDTH))]
            bands = np.array(bands, np.uint64).view(np.int64)
            bits = np.packbits(np.concatenate([low >> np.uint64(40) & np.uint64(1), low >> np.uint64(41) & np.uint64(1)]).astype(bool))
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands[:BANDS], bands[BANDS:], bits.view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "first", "second", "bits"])

    return docs.select("id", sketch(F.col("text").cast("binary")).alias("s")).select("id", "s.*")


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _shared_bands(nodes: DataFrame, collection: str) -> DataFrame:
    """(node, collection) with only the bands that another node has too; nodes without any are left out."""
    bands = nodes.select("node", F.explode(collection).alias("band"))
    common = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("band")
    return bands.join(common, "band").groupBy("node").agg(F.collect_list("band").alias(collection))


def _differing_bits(a: Column, b: Column, bits: int = 2 * HASHES) -> Column:
    return sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(bits // 64))


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets have at least ``percent`` of their union in common."""

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, a_digest: pd.Series, b: pd.Series, b_digest: pd.Series) -> pd.Series:
        out, text, other = [], None, shingle_set(None)
        for one, one_digest, two, two_digest in zip(a, a_digest, b, b_digest):
            if two != text:
                text, other = two, shingle_set(two, size)
            own = shingle_set(one, size)
            both = len(np.intersect1d(own, other, assume_unique=True))
            # Where ids repeat, only the texts that the nodes stand for count.
            same = xxhash.xxh3_128_digest(own.tobytes()) == one_digest and xxhash.xxh3_128_digest(other.tobytes()) == two_digest
            out.append(same and 100 * both >= percent * (len(own) + len(other) - both))
        return pd.Series(out, dtype=bool)

    for side in "ab":
        of_side = nodes.select(F.col("node").alias(side), F.col("first_id").alias(f"{side}_id"), F.col("digest").alias(f"{side}_digest"))
        pairs = pairs.join(of_side, side)
    for side in "ab":
        texts = docs.select(F.col("id").alias("doc"), F.col("text").cast("binary").alias(f"{side}_text"))
        pairs = pairs.join(texts, F.col(f"{side}_id").eqNullSafe(F.col("doc"))).drop("doc", f"{side}_id")
    return pairs.where(linked("a_text", "a_digest", "b_text", "b_digest")).select("a", "b").distinct()


def _with_group(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the group that ``links`` put each node in; a node without links is a group of its own."""
    groups = component_labels(links).withColumnRenamed("label", "group")
    return rows.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))


def _shingle_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of the wanted nodes."""

    @F.pandas_udf("array<long>")
    def shingled(texts: pd.Series, digests: pd.Series) -> pd.Series:
        # Where ids repeat, only the text that the node stands for counts.
        sets = [shingle_set(text, size) for text in texts]
        return pd.Series([s.view(np.int64) if xxhash.xxh3_128_digest(s.tobytes()) == d else None for s, d in zip(sets, digests)])

    of_node = wanted.join(nodes, "node").select("node", "digest", F.col("first_id").alias("own_id"))
    texts = of_node.join(docs, F.col("own_id").eqNullSafe(F.col("id"))).select("node", "digest", F.col("text").cast("binary").alias("text"))
    found = texts.select("node", shingled("text", "digest").alias("shingles"))
    return found.where("shingles IS NOT NULL").dropDuplicates(["node"])


def _shared_counts(sets: DataFrame) -> DataFrame:
    """(node, n, shared): shingles of each node, and how many of them another node has too."""
    holders = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = holders.agg(F.min("node").alias("node"), F.count("*").alias("nodes")).where("nodes = 1").groupBy("node").agg(F.count("*").alias("alone"))
    n = F.size("shingles").cast("long")
    return sets.select("node", n.alias("n")).join(alone, "node", "left").select("node", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("shared"))


def _parities(sets: DataFrame) -> DataFrame:
    """(node, parity): one bit per hash slot, set if an odd number of the node's shingles fall into it.

    Shingles that two sets share cancel out when their sketches are combined by XOR, so the
    bits left are never more than the shingles that only one of the two has.
    """

    @F.pandas_udf("array<long>")
    def parity(shingles: pd.Series) -> pd.Series:
        odd = [np.bincount(s & (PARITY_BITS - 1), minlength=PARITY_BITS) % 2 == 1 for s in shingles]
        return pd.Series([np.packbits(slots).view(np.int64) for slots in odd], dtype=object)

    return sets.select("node", parity("shingles").alias("parity"))


def _side(pairs: DataFrame, facts: DataFrame, node: str, name: str) -> DataFrame:
    """``pairs`` with the node column renamed to ``name`` and its facts beside it."""
    of_side = facts.select(F.col("node").alias("_node"), *[F.col(c).alias(f"{name}_{c}") for c in ("n", "shared", "bits", "parity")])
    return pairs.join(of_side, F.col(node) == F.col("_node")).drop("_node").withColumnRenamed(node, name)


def _can_link(percent: int) -> Column:
    """Whether a and b could be linked, by the shingles that each shares with any node and by their parity sketches."""
    most, total = F.least("a_shared", "b_shared"), F.col("a_n") + F.col("b_n")
    differing = _differing_bits(F.col("a_parity"), F.col("b_parity"), PARITY_BITS)
    return (100 * most >= percent * (total - most)) & ((100 + percent) * differing <= (100 - percent) * total)


def _linked_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose stored shingle sets have at least ``percent`` of their union in common."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    both = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b")


def _links(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join every linked pair of nodes found in the tables."""
    shared = _stored(_shared_bands(nodes, "first").join(_shared_bands(nodes, "second"), "node"), "minhash-bands")
    keys = shared.select("node", F.explode("first").alias("f"), "second").select(
        "node", "f", F.explode("second").alias("s")
    ).select("node", F.xxhash64("f", "s").alias("key"))
    heads = keys.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    members = _stored(keys.join(heads.select("key", "head"), "key").where("node != head"), "minhash-buckets")

    sketch = lambda side: nodes.select(F.col("node").alias(side), F.col("bits").alias(f"{side}_bits"))
    alike = _differing_bits(F.col("a_bits"), F.col("b_bits")) <= MOST_BITS
    with_head = members.select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()
    with_head = with_head.join(sketch("a"), "a").join(sketch("b"), "b").where(alike).select("a", "b")
    links = _stored(_confirmed(with_head, nodes, docs, size, percent), "minhash-links")

    # Buckets whose other nodes are not all in one group by now.
    grouped = _with_group(members.select("key", "node"), links)
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_rows = _stored(grouped.join(mixed.select("key"), "key").select("key", "node"), "minhash-open")
    sets = _stored(_shingle_sets(open_rows.select("node").distinct(), nodes, docs, size), "minhash-sets")
    facts = _stored(_shared_counts(sets).join(nodes.select("node", "bits"), "node").join(_parities(sets), "node"), "minhash-facts")
    rows = open_rows.join(facts, "node")

    most_shared = rows.groupBy("key").agg(F.max(F.struct((F.col("shared") / F.col("n")).alias("share"), "node")).alias("best"))
    central = _side(open_rows.join(most_shared, "key").select("node", F.col("best.node").alias("b")).distinct(), facts, "node", "a")
    central = _side(central, facts, "b", "b").where("a != b").where(_can_link(percent) & alike).select("a", "b")
    links = _stored(links.union(_linked_sets(central, sets, percent)), "minhash-links")

    # The main group of a bucket is compared with the others but never within itself.
    rows = _with_group(rows, links)
    main = rows.groupBy("key").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.min("n").alias("least_n"), F.min(F.struct("node", "group"))["group"].alias("main")
    )
    hopeful = 100 * F.col("shared") >= percent * (F.col("n") + F.col("least_n") - F.col("shared"))
    rows = rows.join(main.where("low < high").drop("low", "high"), "key").where(hopeful)
    rows = _stored(rows.join(shared.withColumnsRenamed({"first": "one", "second": "two"}), "node"), "minhash-mixed")
    side = lambda table, name: table.select("key", "main", *[F.col(c).alias(name if c == "node" else f"{name}_{c}") for c in ("node", "group", "n", "shared", "bits", "parity", "one", "two")])
    across = side(rows.where("group != main"), "a").drop("main").join(side(rows, "b"), "key")
    # A pair shares many tables; only the one of its lowest common bands reports it.
    lowest = [F.array_min(F.array_intersect(f"a_{bands}", f"b_{bands}")) for bands in ("one", "two")]
    across = across.where("a_group != b_group AND (b_group = main OR a < b)").where(_can_link(percent) & alike & (F.col("key") == F.xxhash64(*lowest)))
    across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return links.union(_linked_sets(across, sets, percent))


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when at least ``percent`` of the shingles that either has are
    in both.  ``component_id`` is the smallest id among all documents reachable over links.
    Texts that are null, empty or only white space have no shingles and no links.  Null ids
    never become a component's id unless all its ids are null.  Repeated rows stay repeated.
    Other columns of ``docs`` are ignored, so their names cannot clash.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = _stored(_sketches(docs, shingle), "minhash-sketches")
    nodes = prints.where("n_shingles > 0").groupBy("digest", "first", "second", "bits").agg(F.min("id").alias("first_id"))
    nodes = _stored(nodes.withColumn("node", F.monotonically_increasing_id()), "minhash-nodes")
    labels = component_labels(_links(nodes, docs, shingle, percent)).withColumnRenamed("node", "linked")
    grouped = nodes.join(labels, F.col("node") == F.col("linked"), "left").select(
        "digest", "first_id", F.coalesce("label", "node").alias("label")
    )
    least = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(least, "label").select(F.col("digest").alias("print"), "component_id")
    return prints.join(component, F.col("digest") == F.col("print"), "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
