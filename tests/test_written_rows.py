"""Jobs on small tables made up for the tests, against rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza import schema as S
from cadenza.catalog import empty_catalog
from cadenza.operators.integrity import check_not_null
from cadenza.operators.keys import apply_defaults, insert_if_absent
from cadenza.plans.reports import playlist_contents

DAY = [dt.datetime(2024, 1, d, 12) for d in range(1, 10)]


def table(spark, schema, rows):
    """Rows given as dicts; columns left out are null."""
    loose = S.T.StructType([S.T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], loose)


def members(spark, rows):
    return table(spark, S.PLAYLIST_SONGS, [dict(zip(("playlist_id", "track_id", "date_added"), r)) for r in rows])


USERS = [{"user_id": i, "username": n, "email": f"{n}@example.com", "password_hash": "x", "created_at": DAY[0]} for i, n in ((1, "ann"), (2, "Ann"), (3, "bob"))]
PLAYLISTS = [
    {"playlist_id": i, "user_id": u, "name": n, "created_date": DAY[0].date(), "updated_at": DAY[0]}
    for i, u, n in ((10, 1, "Top Tracks"), (11, 2, "top tracks"), (12, 3, "Top Tracks"), (13, 99, "Top Tracks"), (14, 1, "Gym"))
]


@pytest.fixture(scope="module")
def written_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("written"))
    asked = [
        {"op": "add_song", "playlist_id": 10, "track_id": "a", "received_at": DAY[5]},
        {"op": "add_song", "playlist_id": 10, "track_id": "b", "received_at": DAY[7]},
        {"op": "add_song", "playlist_id": 10, "track_id": "b", "received_at": DAY[6]},
        {"op": "add_song", "playlist_id": 77, "track_id": "b", "received_at": DAY[8]},
        {"op": "add_song", "playlist_id": None, "track_id": "c", "received_at": DAY[8]},
        {"op": "remove_song", "playlist_id": 12, "track_id": "a", "received_at": DAY[8]},
        {"op": "remove_top_song", "username": "ann", "playlist_name": "Gym"},
        {"op": "remove_top_song", "username": "ann", "playlist_name": "gym"},
        {"op": "remove_top_song", "username": "ANN", "playlist_name": "Gym"},
        {"op": "remove_top_song", "username": None, "playlist_name": "Gym"},
    ]
    asked = [{"batch_no": 1, "requested_at": DAY[0], "received_at": DAY[0], "seq": i, **r} for i, r in enumerate(asked, 1)]
    for name, df in {
        "app_users": table(spark, S.APP_USERS, USERS),
        "playlists": table(spark, S.PLAYLISTS, PLAYLISTS),
        "playlist_songs": members(spark, [(10, "a", DAY[1]), (12, "a", DAY[2])]),
        "api_requests": table(spark, S.API_REQUESTS, asked),
    }.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_stored_pairs_win_and_then_the_first_request(spark, written_dir):
    assert rows(jobs.insert_if_absent(spark, written_dir)) == {
        (10, "a", DAY[1], False), (12, "a", DAY[2], False), (10, "b", DAY[7], True), (77, "b", DAY[8], True)
    }


def test_inserting_into_an_empty_table_and_inserting_nothing(spark):
    some = members(spark, [(1, "a", DAY[1]), (1, "a", DAY[0])])
    result, inserted = insert_if_absent(some.where("false"), some, ["playlist_id", "track_id"], ["date_added"])
    assert rows(result) == rows(inserted.select(result.columns)) == {(1, "a", DAY[0])}
    result, inserted = insert_if_absent(result, some.where("false"), ["playlist_id", "track_id"], ["date_added"])
    assert rows(result) == {(1, "a", DAY[0])} and inserted.isEmpty()


def test_touched_playlists_get_the_latest_arrival(spark, written_dir):
    assert rows(jobs.touch_playlists(spark, written_dir)) == {(10, DAY[7])} | {(i, DAY[0]) for i in (11, 12, 13, 14)}


def test_names_resolve_exactly_or_to_null(spark, written_dir):
    assert rows(jobs.resolve_keys(spark, written_dir)) == {(7, 1, 14), (8, 1, None), (9, None, None), (10, None, None)}


def test_an_empty_catalog_replaces_a_stored_one(spark, written_dir):
    columns = {"raw_tracks": 21, "artists": 4, "albums": 5, "songs": 22, "song_artists": 3, "app_users": 5, "playlists": 5, "playlist_songs": 3}
    assert rows(jobs.empty_catalog_tables(spark, written_dir)) == {(name, 0, n) for name, n in columns.items()}


def test_defaults_fill_omitted_columns_only(spark):
    given = table(spark, S.PLAYLISTS, PLAYLISTS[:1])
    filled = apply_defaults(given.drop("created_date", "updated_at"), "playlists", DAY[3])
    assert rows(filled.select("playlist_id", "created_date", "updated_at")) == {(10, DAY[3].date(), DAY[3])}
    kept = apply_defaults(given.drop("updated_at").withColumn("created_date", F.lit(None).cast("date")), "playlists", DAY[3])
    assert rows(kept.select("created_date", "updated_at")) == {(None, DAY[3])}
    assert [r.asDict()["rule"] for r in check_not_null({"playlists": kept}).collect()] == ["not_null:created_date"]
    credit = apply_defaults(spark.createDataFrame([(1, 2)], "song_id long, artist_id long"), "song_artists", DAY[3])
    assert rows(credit) == {(1, 2, 1)} and credit.schema["billing_order"].dataType == S.T.ShortType()


def small_catalog(spark):
    song = {"album_id": 1, "genre": "pop"}
    songs = [(1, "a", "Alpha", 50), (2, "b", "Beta", 70), (3, "c", "Uncredited", 90)]
    return empty_catalog(spark).replace(
        songs=table(spark, S.SONGS, [{**song, "song_id": i, "track_id": t, "title": n, "popularity": p} for i, t, n, p in songs]),
        artists=table(spark, S.ARTISTS, [{"artist_id": i, "name": n} for i, n in ((1, "Zed"), (2, "Yan"), (3, "Xia"))]),
        song_artists=spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 3, 2), (2, 3, 1)], S.SONG_ARTISTS),
        app_users=table(spark, S.APP_USERS, USERS),
        playlists=table(spark, S.PLAYLISTS, PLAYLISTS),
    )


def test_contents_of_playlists_of_one_name(spark):
    held = [(10, "a", DAY[1]), (10, "b", DAY[1]), (10, "c", DAY[1]), (10, "gone", DAY[1]), (11, "a", DAY[1]), (12, "a", DAY[2]), (13, "a", DAY[1]), (14, "b", DAY[1])]
    found = playlist_contents(small_catalog(spark).replace(playlist_songs=members(spark, held)), "Top Tracks")
    assert [tuple(r) for r in found.collect()] == [
        ("Top Tracks", "bob", "Alpha", "a", "Zed, Xia, Yan", "pop", 50, DAY[2]),
        ("Top Tracks", "ann", "Beta", "b", "Xia", "pop", 70, DAY[1]),
        ("Top Tracks", "ann", "Alpha", "a", "Zed, Xia, Yan", "pop", 50, DAY[1]),
    ]


def test_staging_holds_the_last_delivery_and_songs_accumulate(spark, small_dir):
    clean = {name: rows(jobs._clean(spark, small_dir, name).select("source_row", "track_id")) for name in ("track_feed", "track_feed_update")}
    assert rows(jobs.replace_staging(spark, small_dir)) == clean["track_feed_update"]
    before = {r.track_id for r in jobs.dedupe_songs(spark, small_dir).collect()}
    reloaded = jobs.reload_catalog_update(spark, small_dir).collect()
    assert {r.track_id for r in reloaded if not r.from_update} == before
    new = {r.track_id for r in reloaded if r.from_update}
    assert new and new <= {track for _, track in clean["track_feed_update"]} - before
