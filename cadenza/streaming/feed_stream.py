"""Loading the track feed continuously with Structured Streaming.

Feed lines may arrive in any order and any split into micro-batches.  Three
streaming queries share the source:

* unclean lines go to a quarantine table (file sink, exactly once);
* per track, the winning line (lowest source_row among clean lines with a
  first-billed artist) is a streaming ``min`` aggregation;
* per (track, artist), the first billing position is another ``min``.

The two aggregations run in update mode; each micro-batch writes the keys it
changed to a folder named after its epoch, overwriting that folder if the
epoch is replayed after a failure.  Because ``min`` is idempotent, the
current catalog is the ``min`` over all written epochs, so a late line with a
lower source_row still wins and no line counts twice.  The Spark checkpoints
keep the aggregation state and progress across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.rules import first_broken_rule
from cadenza.functions.text import artist_tokens, primary_artist, strip_spaces
from cadenza.schema import FEED_COLUMNS, FEED_SCHEMA, FEED_TEXT_COLUMNS

_WINNER_FIELDS = ["source_row", "track_name", "album_name", "primary_artist", "track_genre", "popularity", "duration_ms"]


def read_feed_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None, file_pattern: str | None = None
) -> DataFrame:
    """A stream of feed lines from Parquet files appearing under ``path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    # Deliveries may land in nested folders (for example one per day).
    return reader.option("recursiveFileLookup", "true").parquet(path)


def _classified(lines: DataFrame) -> DataFrame:
    with_status = lines.withColumn("reason", first_broken_rule())
    clean = F.col("reason").isNull()
    cols = [
        F.when(clean, strip_spaces(n)).otherwise(F.col(n)).alias(n) if n in FEED_TEXT_COLUMNS else F.col(n)
        for n, _ in FEED_COLUMNS
    ]
    return with_status.select(*cols, "reason")


def _epoch_writer(root: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/epoch={epoch_id}")

    return write


def start_feed_load(
    lines: DataFrame, out_root: str, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the quarantine, winner and credit queries over a stream of feed lines."""
    classified = _classified(lines)
    clean = classified.where(F.col("reason").isNull()).drop("reason")
    quarantine = classified.where(F.col("reason").isNotNull()).select("source_row", "track_id", "reason")
    winners = (
        clean.withColumn("primary_artist", primary_artist("artists"))
        .where(F.col("primary_artist") != "")
        .groupBy("track_id")
        .agg(F.min(F.struct(*_WINNER_FIELDS)).alias("w"))
    )
    credits = (
        clean.select("track_id", "source_row", F.posexplode(artist_tokens("artists")).alias("pos", "token"))
        .select("track_id", "source_row", (F.col("pos") + 1).alias("position"), strip_spaces("token").alias("artist"))
        .where(F.col("artist") != "")
        .groupBy("track_id", "artist")
        .agg(F.min(F.struct("source_row", "position")).alias("c"))
    )

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")

    return [
        trigger(
            quarantine.writeStream.format("parquet")
            .option("path", f"{out_root}/quarantine")
            .option("checkpointLocation", f"{checkpoint_root}/quarantine")
            .outputMode("append")
        ).start(),
        trigger(
            winners.writeStream.foreachBatch(_epoch_writer(f"{out_root}/winners"))
            .option("checkpointLocation", f"{checkpoint_root}/winners")
            .outputMode("update")
        ).start(),
        trigger(
            credits.writeStream.foreachBatch(_epoch_writer(f"{out_root}/credits"))
            .option("checkpointLocation", f"{checkpoint_root}/credits")
            .outputMode("update")
        ).start(),
    ]


def _read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def streamed_songs(spark: SparkSession, out_root: str) -> DataFrame:
    """The songs the stream has loaded so far: one row per track with a winning line.

    Columns: track_id, title, album, primary_artist, genre, popularity,
    duration_seconds, credit_count.
    """
    winners = _read_epochs(
        spark,
        f"{out_root}/winners",
        "track_id string, w struct<source_row:bigint,track_name:string,album_name:string,primary_artist:string,"
        "track_genre:string,popularity:smallint,duration_ms:int>",
    ).groupBy("track_id").agg(F.min("w").alias("w"))
    credits = (
        _read_epochs(spark, f"{out_root}/credits", "track_id string, artist string, c struct<source_row:bigint,position:int>")
        .select("track_id", "artist")
        .distinct()
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).cast("int").alias("credit_count"))
    )
    return winners.join(credits, "track_id", "left").select(
        "track_id",
        F.col("w.track_name").alias("title"),
        F.col("w.album_name").alias("album"),
        F.col("w.primary_artist").alias("primary_artist"),
        F.col("w.track_genre").alias("genre"),
        F.col("w.popularity").alias("popularity"),
        (F.col("w.duration_ms").cast("decimal(13,0)") / F.lit(1000)).cast("decimal(10,3)").alias("duration_seconds"),
        F.coalesce("credit_count", F.lit(0)).alias("credit_count"),
    )


def run_feed_load(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    checkpoint_root: str,
    files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Process every feed file in ``source_dir`` (matching ``file_pattern``) now; return the songs."""
    lines = read_feed_stream(spark, source_dir, files_per_trigger, file_pattern)
    queries = start_feed_load(lines, out_root, checkpoint_root)
    for q in queries:
        q.awaitTermination()
    return streamed_songs(spark, out_root)
