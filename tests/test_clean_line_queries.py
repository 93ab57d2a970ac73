"""Queries over clean feed lines run on a feed that a load refuses, and jobs that store their results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.catalog import empty_catalog
from cadenza.operators.integrity import cascade_delete_songs
from cadenza.plans.load import LoadError


@pytest.fixture(scope="module")
def refused_dir(spark, small_dir, tmp_path_factory):
    """The small feed with one more clean line, made up for the test, that repeats a source_row."""
    folder = tmp_path_factory.mktemp("refused")
    feed = spark.read.parquet(f"{small_dir}/track_feed.parquet")
    line = jobs.dedupe_songs(spark, small_dir).select("source_row").limit(1)
    again = feed.join(line, "source_row").limit(1).select(
        *[
            F.lit({"track_id": "new-track", "artists": " Zed ;; Ann", "album_name": " New "}[c]).alias(c)
            if c in ("track_id", "artists", "album_name")
            else F.col(c)
            for c in feed.columns
        ]
    )
    feed.unionByName(again).write.parquet(f"{folder}/track_feed.parquet")
    for name in ("app_users", "playlists", "playlist_songs"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_clean_line_queries_do_not_need_a_loadable_feed(spark, refused_dir):
    with pytest.raises(LoadError):
        jobs.load_catalog(spark, refused_dir)
    names = {r["name"] for r in jobs.extract_artists(spark, refused_dir).collect()}
    assert {"Zed", "Ann"} <= names
    album = jobs.extract_albums(spark, refused_dir).where("title = 'New'").collect()
    assert [tuple(r) for r in album] == [("New", "Zed", None)]
    song = jobs.dedupe_songs(spark, refused_dir).where("track_id = 'new-track'").collect()
    assert [(r["album_title"], r["primary_artist"]) for r in song] == [("New", "Zed")]
    credits = jobs.link_song_artists(spark, refused_dir).where("track_id = 'new-track'").collect()
    assert {(r["artist"], r["billing_order"]) for r in credits} == {("Zed", 1), ("Ann", 3)}
    assert jobs.albums_without_songs(spark, refused_dir).where("title = 'New'").isEmpty()


def test_reduced_tables_and_quarantine_are_stored(spark, small_dir):
    for job in (jobs.cascade_delete, jobs.quarantine_feed_rows):
        files = job(spark, small_dir).inputFiles()
        assert files and not any(small_dir in f for f in files)
    playlist_songs = jobs.cascade_delete(spark, small_dir).inputFiles()[0].rsplit("/", 2)[0]
    users = spark.read.parquet(f"{playlist_songs}/app_users")
    assert users.where("user_id % 10 = 0").isEmpty() and not users.isEmpty()
    assert spark.read.parquet(f"{playlist_songs}/playlists").where("user_id % 10 = 0").isEmpty()


def test_deleting_songs_takes_credits_and_memberships(spark):
    cat = empty_catalog(spark)
    cat = cat.replace(
        songs=spark.createDataFrame([(1, "t1"), (2, "t2")], "song_id long, track_id string"),
        song_artists=spark.createDataFrame([(1, 7), (2, 7), (2, 8)], "song_id long, artist_id long"),
        playlist_songs=spark.createDataFrame([(5, "t1"), (5, "t2"), (6, "gone")], "playlist_id long, track_id string"),
    )
    after = cascade_delete_songs(cat, spark.createDataFrame([(2,), (2,), (99,)], "song_id long"))
    assert [r["song_id"] for r in after.songs.collect()] == [1]
    assert [tuple(r) for r in after.song_artists.collect()] == [(1, 7)]
    assert {(r["playlist_id"], r["track_id"]) for r in after.playlist_songs.collect()} == {(5, "t1"), (6, "gone")}


def test_a_feed_written_anew_is_loaded_again(spark, small_dir, tmp_path):
    for name in ("app_users", "playlists", "playlist_songs"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    feed = spark.read.parquet(f"{small_dir}/track_feed.parquet")
    for genre in ("pop", "rock"):
        feed.where(F.col("track_genre") == genre).write.mode("overwrite").parquet(f"{tmp_path}/track_feed.parquet")
        assert [r["genre"] for r in jobs.list_genres(spark, str(tmp_path)).collect()] == [genre]
