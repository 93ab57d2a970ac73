"""Keys and inserts: ordered surrogate ids, insert-if-absent, defaults.

These replace what the database did per row (identity columns, ``ON CONFLICT
DO NOTHING``, column defaults) with whole-table DataFrame operations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import scratch_path

_PART = "_ids_part"
_LOCAL = "_ids_local"
_LOW_BITS = (1 << 33) - 1


def _order_cols(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def assign_ids(
    df: DataFrame,
    order_by: list[str | Column],
    id_col: str,
    start: int = 0,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    Returns the numbered rows and the last id issued.  The order must be total
    (no two rows equal on ``order_by``), so the ids do not depend on how the
    input is partitioned.

    A global ``row_number`` would move every row into one task.  Instead the
    rows are range-partitioned and sorted on the order key, numbered inside
    each partition, and each partition's offset is the number of rows in the
    partitions before it.  Range bounds are sampled, so the partitioned rows
    are written once to the shared checkpoint folder, and both the counts and
    the rows are read from that copy.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_cols(order_by)
    path = scratch_path(spark, "ids")
    (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .write.parquet(path)
    )
    ranged = spark.read.parquet(path)
    # One row per partition: a bounded table, safe to collect and broadcast.
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets: dict[int, int] = {}
    running = start
    for row in sorted(counts, key=lambda r: r[_PART]):
        offsets[row[_PART]] = running
        running += row["_n"]
    offset_df = spark.createDataFrame(sorted(offsets.items()), f"{_PART} int, _offset long")
    numbered = (
        ranged.join(F.broadcast(offset_df), _PART)
        .withColumn(id_col, (F.col("_offset") + F.col(_LOCAL) + F.lit(1)).cast("long"))
        .drop(_PART, _LOCAL, "_offset")
    )
    return numbered, running


def first_per_key(df: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """The row with the smallest ``order_by`` per ``key`` (``DISTINCT ON``).

    Uses ``min(struct(...))`` so the choice is combined map-side: a key held by
    a third of all rows is reduced in every task before the shuffle instead
    of being sorted in one.
    """
    others = [c for c in df.columns if c not in key and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in others])
    return df.groupBy(*key).agg(F.min(packed).alias("_first")).select(
        *key, *[F.col(f"_first.{c}").alias(c) for c in order_by + others]
    )


def insert_if_absent(
    target: DataFrame,
    new: DataFrame,
    key: list[str],
    order_by: list[str],
) -> tuple[DataFrame, DataFrame]:
    """``INSERT ... ON CONFLICT (key) DO NOTHING`` for a batch of rows.

    Stored rows win; among new rows with the same key only the first by
    ``order_by`` is inserted.  Returns (the table after the insert, the rows
    actually inserted).  ``new`` may carry the ``order_by`` columns on top of
    the target's columns; they are dropped from the result.
    """
    firsts = first_per_key(new, key, order_by)
    inserted = firsts.join(target.select(*key), key, "left_anti")
    result = target.unionByName(inserted.select(*target.columns))
    return result, inserted


def derive_duration(df: DataFrame, ms_col: str = "duration_ms", out_col: str = "duration_seconds") -> DataFrame:
    """``duration_seconds`` = ms / 1000 as an exact ``DECIMAL(10,3)``."""
    return df.withColumn(out_col, (F.col(ms_col).cast("decimal(13,0)") / F.lit(1000)).cast("decimal(10,3)"))


# Column defaults of the catalog tables: what an insert that omits the column gets.
_DEFAULTS = {
    "app_users": {"created_at": "now"},
    "artists": {"created_at": "now"},
    "albums": {"created_at": "now"},
    "songs": {"created_at": "now"},
    "song_artists": {"billing_order": 1},
    "playlists": {"created_date": "today", "updated_at": "now"},
    "playlist_songs": {"date_added": "now"},
}


def apply_defaults(df: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """Add the columns an insert into ``table`` omitted, with their defaults.

    Only missing columns are filled: a column that is present keeps its nulls,
    which the not-null check then reports.  ``as_of`` is the transaction clock,
    so every row of one insert gets the same time.
    """
    out = df
    for col, default in _DEFAULTS.get(table, {}).items():
        if col in df.columns:
            continue
        if default == "now":
            value = F.lit(as_of).cast("timestamp")
        elif default == "today":
            value = F.to_date(F.lit(as_of).cast("timestamp"))
        else:
            value = F.lit(default).cast("smallint")
        out = out.withColumn(col, value)
    return out
