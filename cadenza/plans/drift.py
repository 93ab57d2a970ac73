"""How far the values of a feed's columns have shifted between two deliveries.

Some faults break no rule of a single line: a feature sent in percent, a genre gone missing, a
column filled with its default.  They show in how the values are distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.schema import FEED_COLUMNS
from cadenza.session import scratch_path

GENRE = "track_genre"
#: The columns compared by the order of their values: all from popularity on but the genre.
ORDERED = [name for name, _ in FEED_COLUMNS[5:] if name != GENRE]


def _value_counts(old: DataFrame, new: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """(column_name, value, old, new): lines of each delivery that hold each value, null included."""
    side = lambda feed, *held: feed.select(*[F.col(c).cast(kind).alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value"
    ).select("column_name", "value", F.lit(held[0]).alias("old"), F.lit(held[1]).alias("new"))
    both = side(old, 1, 0).unionAll(side(new, 0, 1))
    return both.groupBy("column_name", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))


def _share_gap(old: str, new: str) -> Column:
    return F.abs(F.try_divide(F.col(old), F.col("old_total")) - F.try_divide(F.col(new), F.col("new_total")))


def delivery_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """(column_name, old_nulls, new_nulls, shift) for every column from popularity on.

    ``old_nulls`` and ``new_nulls`` are the shares of lines without a value.  ``shift`` lies between 0
    (equally distributed) and 1: the greatest gap between the cumulative distributions, or for the
    genre half the sum of the gaps between its shares.  It is null when a delivery has no value.

    Values are counted first.  The counts are range-partitioned and summed up within each
    partition, after the sums of the partitions before it, so no column passes through one task.
    """
    spark = old.sparkSession
    path = scratch_path(spark, "value-counts")
    counts = _value_counts(old, new, ORDERED, "double")
    counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/ordered")
    _value_counts(old, new, [GENRE], "string").write.parquet(f"{path}/genres")
    ordered, genres = spark.read.parquet(f"{path}/ordered"), spark.read.parquet(f"{path}/genres")

    total = lambda name, rows: F.sum(F.when(rows, F.col(name)).otherwise(0))
    known = F.col("value").isNotNull()
    totals = ordered.drop("part").withColumn("value", F.col("value").cast("string")).unionByName(genres).groupBy("column_name").agg(
        *[total(name, known).alias(f"{name}_total") for name in ("old", "new")],
        *[F.try_divide(total(name, ~known), F.sum(name)).alias(f"{name}_nulls") for name in ("old", "new")],
    )
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.where(known).groupBy("column_name", "part").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    offsets = parts.select(
        "column_name", "part", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in ("old", "new")]
    )
    up_to = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = ordered.where(known).join(offsets, ["column_name", "part"]).select(
        "column_name", *[(F.col(f"{n}_before") + F.sum(n).over(up_to)).alias(n) for n in ("old", "new")]
    )
    shifts = running.join(totals, "column_name").groupBy("column_name").agg(F.max(_share_gap("old", "new")).alias("shift"))
    genre = genres.where(known).join(totals, "column_name").groupBy("column_name").agg((F.sum(_share_gap("old", "new")) / 2).alias("shift"))
    # Without any line there are no counts, but still a row for every column.
    names = spark.createDataFrame([(name,) for name in [*ORDERED, GENRE]], "column_name string")
    return names.join(totals, "column_name", "left").join(shifts.unionByName(genre), "column_name", "left").select(
        "column_name", "old_nulls", "new_nulls", "shift"
    )
