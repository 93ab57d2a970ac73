"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A fingerprint is 64 bits: bit i is set when more than half of the document's
shingle hashes have it set.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form components.

How the search is spread over the cluster:

1. Equal fingerprints become one row, so thousands of exact copies cost one point.
2. A vantage-point tree is built over a bounded sample.  It only decides where
   rows go: every distinct fingerprint is routed through it to one or more leaves.
   A point outside a ball by at most ``max_bits`` also enters the ball, so by the
   triangle inequality every close pair meets in at least one leaf.
3. Each leaf is searched exactly, by further vantage points and then by comparing
   all points of a small ball.  It returns one link per point to the smallest
   point of its local group, never all pairs.
4. The links of all leaves are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.graph import component_labels
from cadenza.llm.text import free_name
from cadenza.session import checkpoint_root

HASH_SEED = 42
#: The vantage points are placed on a tenth of the distinct fingerprints, or this many if fewer; all are searched.
SAMPLE_ROWS = 20_000
#: Distinct fingerprints a leaf is planned to hold.
LEAF_ROWS = 8_000
#: Points compared with each other directly, without further vantage points.
BALL_ROWS = 256


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text as an unsigned integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Repeated shingles count each time.  A text of fewer words than a shingle is
    one shingle; a null text or one without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    width = min(shingle, len(words))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    grams = zip(*(words[i:] for i in range(width)))
    n = len(words) - width + 1
    hashes = np.fromiter((digest(join(gram), HASH_SEED) for gram in grams), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(65536, n, 65536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint's bits are stored in a signed bigint."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col).cast("binary")).alias("fingerprint"))


def _distance(points: np.ndarray, vantage) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _split(points: np.ndarray, max_bits: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that cut ``points`` into two parts with little overlap.

    Of a few vantage points and all radii, takes the cut that leaves the fewest
    pairs to compare, counting points that fall in both parts twice.  None when no
    cut saves a fifth of the pairs, so searching never costs more than comparing all.
    """
    best, cut = 0.8 * len(points) ** 2, None
    for vantage in rng.choice(points, 6):
        within = np.cumsum(np.bincount(_distance(points, vantage), minlength=65 + max_bits))
        inner, outer = within[max_bits : 65 + max_bits], len(points) - within[:65]
        pairs = inner.astype(float) ** 2 + outer.astype(float) ** 2
        if pairs.min() < best:
            best, cut = pairs.min(), (vantage, int(pairs.argmin()))
    return cut


def build_tree(sample: np.ndarray, scale: float, max_bits: int) -> list[tuple[np.uint64, int, int, int]]:
    """Vantage-point tree over a sample that stands for ``scale`` times its points.

    Nodes are (vantage, radius, inside, outside).  A child that is not a node is a
    leaf, given as minus its number less one.  An empty list is a single leaf.
    """
    rng = np.random.default_rng(HASH_SEED)
    nodes: list[tuple[np.uint64, int, int, int]] = []
    leaves = 0

    def grow(points: np.ndarray) -> int:
        nonlocal leaves
        cut = _split(points, max_bits, rng) if len(points) > 16 and len(points) * scale > LEAF_ROWS else None
        if cut is None:
            leaves += 1
            return -leaves
        at = len(nodes)
        nodes.append((cut[0], cut[1], 0, 0))
        far = _distance(points, cut[0])
        inside = grow(points[far <= cut[1] + max_bits])
        outside = grow(points[far > cut[1]])
        nodes[at] = (cut[0], cut[1], inside, outside)
        return at

    grow(sample)
    return nodes


def leaves_of(points: np.ndarray, tree: list[tuple[np.uint64, int, int, int]], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf that each point visits."""
    if not tree:
        return np.arange(len(points)), np.zeros(len(points), np.int64)
    rows, leaves, todo = [], [], [(0, np.arange(len(points)))]
    while todo:
        node, at = todo.pop()
        if node < 0:
            rows.append(at)
            leaves.append(np.full(len(at), -node - 1))
            continue
        vantage, radius, inside, outside = tree[node]
        far = _distance(points[at], vantage)
        todo += [(inside, at[far <= radius + max_bits]), (outside, at[far > radius])]
    return np.concatenate(rows), np.concatenate(leaves)


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair (a, b) in ``root``, where a group's root is its smallest index."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def local_groups(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For sorted distinct points, the index of the smallest point in each one's group."""
    root, rng = np.arange(len(points)), np.random.default_rng(HASH_SEED)
    todo = [root.copy()]
    while todo:
        at = todo.pop()
        cut = _split(points[at], max_bits, rng) if len(at) > BALL_ROWS else None
        if cut:
            far = _distance(points[at], cut[0])
            todo += [at[far <= cut[1] + max_bits], at[far > cut[1]]]
            continue
        for start in range(0, len(at), BALL_ROWS):
            block = at[start : start + BALL_ROWS]
            a, b = np.nonzero(_distance(points[block][:, None], points[at[start:]][None, :]) <= max_bits)
            _merge(root, block[a], at[start:][b])
    return root


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all pairs within ``max_bits``."""
    total = prints.count()
    share = min(0.1, SAMPLE_ROWS / max(total, 1))
    chosen = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = chosen.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    tree = build_tree(np.sort(sample), total / max(len(sample), 1), max_bits)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64)
            row, leaf = leaves_of(points.view(np.uint64), tree, max_bits)
            yield pd.DataFrame({"leaf": leaf, "fingerprint": points[row]})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(group["fingerprint"].to_numpy(np.int64).view(np.uint64))
        root = local_groups(points, max_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": points[linked].view(np.int64), "b": points[root[linked]].view(np.int64)})

    routed = prints.mapInPandas(route, "leaf long, fingerprint long")
    return routed.groupBy("leaf").applyInPandas(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among all documents reachable over links
    of at most ``max_bits`` differing bits.  Texts that are null, empty or only
    white space share fingerprint 0 and are linked like any other.  Null ids never
    become a component's id unless all its ids are null.  Repeated rows stay
    repeated.  Other columns of ``docs`` are ignored, so their names cannot clash.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    labels = component_labels(_links(classes.select("fingerprint"), max_bits))
    linked = classes.join(labels, F.col("fingerprint") == F.col("node"))
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("least_id"))
    joined = linked.join(smallest, "label").select(F.col("fingerprint").alias("linked"), "least_id")
    component = classes.join(joined, F.col("fingerprint") == F.col("linked"), "left").select(
        F.col("fingerprint").alias("print"),
        F.when(F.col("linked").isNull(), F.col("first_id")).otherwise(F.col("least_id")).alias("component_id"),
    )
    return prints.join(component, F.col("fingerprint") == F.col("print")).select("id", "fingerprint", "component_id")


def keep_one_per_component(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one row of each component stays.

    It is the row with the smallest id; null ids come last, and of rows that repeat an id the
    text decides.  Of rows that repeat both id and text one stays.  Columns are unchanged,
    whatever their names.
    """
    row = free_name(docs, "_row")
    id_ = F.col(id_col)
    keyed = docs.withColumn(row, F.struct(id_.isNull().alias("unnamed"), id_.alias("id"), F.xxhash64(text_col).alias("digest")))
    found = near_duplicates(keyed, shingle, max_bits, row, text_col)
    # The rows to keep grow with the documents, so they are joined by a shuffle at every size.
    first = found.where("id = component_id").select(F.col("id").alias(row)).distinct().hint("merge")
    return keyed.join(first, row).dropDuplicates([row]).select(docs.columns)
