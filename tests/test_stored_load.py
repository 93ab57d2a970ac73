"""Loads are published whole, add files only, and leave nothing behind when they fail."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from cadenza.operators.integrity import check_added_keys
from cadenza.plans.change_log import tables_equal
from cadenza.plans.load import LOAD_TABLES, LoadError, feed_load_errors, load_catalog, stage, user_catalog
from cadenza.sources.feed import read_feed
from cadenza.sources.store import latest_version, read_catalog, write_catalog


def files(root):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(root) for name in names}


def test_a_delivery_adds_files_and_a_refused_one_leaves_none(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    feed, update = (read_feed(spark, small_dir, name) for name in ("track_feed", "track_feed_update"))
    with pytest.raises(LoadError):
        load_catalog(spark, feed.unionAll(feed), root=root)
    assert files(root) == {} and latest_version(spark, root) is None

    first = load_catalog(spark, feed, user_catalog(spark, small_dir), root=root)
    before, rows = files(root), {name: first.table(name).collect() for name in LOAD_TABLES}
    second = load_catalog(spark, update, first, root=root)
    after = files(root)
    assert before.items() <= after.items()
    assert second.folders["songs"][:-1] == first.folders["songs"] and second.folders["playlists"] == first.folders["playlists"]
    for name in ("artists", "albums", "songs", "song_artists"):
        assert set(rows[name]) <= set(second.table(name).collect())
    assert second.songs.count() > len(rows["songs"])
    with pytest.raises(LoadError):
        load_catalog(spark, update.unionAll(update), second, root=root)
    assert files(root) == after

    again = load_catalog(spark, update, second, root=root)
    for name in ("artists", "albums", "songs", "song_artists"):
        assert tables_equal(again.table(name), second.table(name))
    assert again.last_ids == second.last_ids


def test_a_broken_row_stops_a_load(spark, small_dir, tmp_path, monkeypatch):
    from cadenza.operators import normalize

    find = normalize.new_credits
    monkeypatch.setattr(normalize, "new_credits", lambda cat, raw: find(cat, raw).withColumn("billing_order", F.lit(0).cast("smallint")))
    with pytest.raises(LoadError, match="song_artists"):
        load_catalog(spark, read_feed(spark, small_dir), root=str(tmp_path))
    assert files(str(tmp_path)) == {}


def test_added_rows_are_checked_against_stored_keys(spark, small_dir, tmp_path):
    base = load_catalog(spark, read_feed(spark, small_dir), root=str(tmp_path))
    song = spark.createDataFrame(base.songs.limit(1).collect(), base.songs.schema)
    added = {"songs": song.withColumn("song_id", F.lit(-1).cast("long")).withColumn("album_id", F.lit(-5).cast("long"))}
    found = {(r.check_name, r.rule) for r in check_added_keys(base, added).collect()}
    assert found == {("check_unique", "track_id"), ("check_references", "album_id")}
    # Of the stored songs only keys are read.
    plan = check_added_keys(base, added)._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: (\S+)", plan)
    assert any("track_id" in columns for columns in read) and not any("title" in columns and "genre" in columns for columns in read)


def test_a_written_catalog_reads_back_row_for_row(spark, small_dir, tmp_path):
    cat = load_catalog(spark, read_feed(spark, small_dir), user_catalog(spark, small_dir))
    version = write_catalog(cat, str(tmp_path))
    back = read_catalog(spark, str(tmp_path), version)
    assert back.last_ids == cat.last_ids
    for name, table in cat.tables().items():
        assert back.table(name).schema == table.schema and tables_equal(back.table(name), table)
    # Only the playlists are written again; the other tables keep their files.
    fewer = write_catalog(cat.replace(playlists=cat.playlists.limit(1)), str(tmp_path), ["playlists"], version)
    assert read_catalog(spark, str(tmp_path)).playlists.count() == 1 and fewer == latest_version(spark, str(tmp_path))
    assert read_catalog(spark, str(tmp_path), version).playlists.count() == cat.playlists.count()


def test_load_check_reads_winning_genres_without_sorting_whole_lines(spark, capsys):
    long = "g" * 101
    lines = [(1, "a", "x", "rock"), (2, "a", "x", long), (3, "b", ";y", long), (4, "b", "y", "pop"), (5, "c", "z", long), (6, "c", "z", "pop")]
    raw = spark.createDataFrame(lines, "source_row long, track_id string, artists string, track_genre string")
    found = feed_load_errors(raw)
    assert [tuple(r) for r in found.collect()] == [("genre_too_long", 5)]
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_a_delivery_is_staged_in_parts_of_bounded_size(spark, small_dir, tmp_path):
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {name: spark.conf.get(name) for name in sizes}
    feed = read_feed(spark, small_dir)
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        stage(feed, str(tmp_path / "feed"))
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    parts = [name for name in files(str(tmp_path / "feed" / "outcome=clean")) if name.endswith(".parquet")]
    assert len(parts) > spark.sparkContext.defaultParallelism
    assert spark.read.parquet(str(tmp_path / "feed")).count() == feed.count()
