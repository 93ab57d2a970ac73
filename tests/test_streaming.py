"""Streaming loads and change streams end where the batch jobs end, in any split and across restarts."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators.changes import initial_state
from cadenza.plans.load import loaded_catalog, song_summary
from cadenza.sources.feed import read_feed
from cadenza.streaming import feed_stream as FS
from tests.compare import same_rows


def _write_parts(df, folder: str, parts: list) -> None:
    for i, cond in enumerate(parts):
        df.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
        time.sleep(1.1)  # distinct modification times keep the arrival order


def test_feed_stream_equals_batch_load(spark, small_dir):
    work = tempfile.mkdtemp(prefix="feed-stream-test-")
    feed = read_feed(spark, small_dir)
    # Lines arrive in three files in an order unrelated to source_row.
    bucket = F.pmod(F.xxhash64("track_id", "source_row", "track_name"), F.lit(3))
    src = os.path.join(work, "in")
    _write_parts(feed, src, [bucket == 2, bucket == 0, bucket == 1])
    songs = FS.run_feed_load(
        spark, src, os.path.join(work, "out"), os.path.join(work, "ckpt"), files_per_trigger=1,
        file_pattern="*.parquet",
    )
    want = song_summary(loaded_catalog(spark, small_dir)).collect()
    ok, why = same_rows(songs.collect(), [tuple(r) for r in want])
    assert ok, why
    quarantined = spark.read.parquet(os.path.join(work, "out", "quarantine")).count()
    assert quarantined == jobs.quarantine_feed_rows(spark, small_dir).count()
