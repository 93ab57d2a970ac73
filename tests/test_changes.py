"""The change engine against the one-at-a-time model, on the test log and on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from cadenza import schema as S
from cadenza.operators.changes import apply_requests, initial_state
from cadenza.plans.change_log import crud_round_trip, tables_equal
from cadenza.plans.load import loaded_catalog
from cadenza.sources.feed import read_table
from tests.sequential_model import apply_one_at_a_time

T0 = dt.datetime(2025, 1, 1)


def _model_inputs(state):
    users = {r["user_id"]: r.asDict() for r in state.app_users.collect()}
    playlists = {r["playlist_id"]: r.asDict() for r in state.playlists.collect()}
    members = {(r["playlist_id"], r["track_id"]): r["date_added"] for r in state.playlist_songs.collect()}
    songs = [r.asDict() for r in state.songs.collect()]
    return users, playlists, members, songs


def _check_against_model(state, requests):
    result = apply_requests(state, requests)
    got = {r["seq"]: r for r in result.outcomes.collect()}
    users, playlists, members, songs = _model_inputs(state)
    want, w_users, w_playlists, w_members = apply_one_at_a_time(
        users, playlists, members, songs, [r.asDict() for r in requests.collect()]
    )
    for seq, (status, extra) in want.items():
        assert got[seq]["status"] == status, (seq, got[seq], status)
        for k, v in extra.items():
            assert got[seq][k] == v, (seq, k, got[seq][k], v)
    assert {r["user_id"] for r in result.app_users.collect()} == set(w_users)
    assert {
        r["playlist_id"]: (r["user_id"], r["name"], r["updated_at"]) for r in result.playlists.collect()
    } == {k: (v["user_id"], v["name"], v["updated_at"]) for k, v in w_playlists.items()}
    assert {(r["playlist_id"], r["track_id"]): r["date_added"] for r in result.playlist_songs.collect()} == w_members
    return result, got


def test_request_log_matches_one_at_a_time(spark, small_dir):
    cat = loaded_catalog(spark, small_dir)
    state = initial_state(spark, cat.app_users, cat.playlists, cat.playlist_songs, cat.songs)
    _check_against_model(state, read_table(spark, small_dir, "api_requests"))


def _req(seq, op, **fields):
    row = {c: None for c in ["user_id", "username", "email", "password_hash", "playlist_id", "playlist_name", "track_id", "genre"]}
    row.update(fields)
    at = T0 + dt.timedelta(minutes=seq)
    row.update({"seq": seq, "batch_no": 1, "received_at": at, "requested_at": at, "op": op})
    return row


def test_edge_cases(spark):
    # Made-up accounts and playlists for the test.
    users = spark.createDataFrame(
        [(1, "ann", "ann@example.test", "h", T0), (2, "bo", "bo@example.test", "h", T0)], S.APP_USERS
    )
    playlists = spark.createDataFrame(
        [
            (10, 1, "Mix", T0.date(), T0),
            (11, 1, "Chill", T0.date(), T0),
            (12, 2, "Mix", T0.date(), T0),
        ],
        S.PLAYLISTS,
    )
    members = spark.createDataFrame([(10, "t1", T0), (11, "t2", T0)], S.PLAYLIST_SONGS)
    songs = spark.createDataFrame(
        [("t1", "rock", 50), ("t2", "rock", 90), ("t3", "pop", 90), ("t4", "pop", 90)],
        "track_id string, genre string, popularity int",
    )
    state = initial_state(spark, users, playlists, members, songs)
    log = [
        # two unique keys: (a, x), (a, y), (b, y) -> ok, conflict, ok
        _req(1, "create_user", username="a", email="x", password_hash="h"),
        _req(2, "create_user", username="a", email="y", password_hash="h"),
        _req(3, "create_user", username="b", email="y", password_hash="h"),
        _req(4, "create_user", username=" ", email="z", password_hash="h"),
        _req(5, "create_user", username="", email="w", password_hash="h"),
        _req(6, "create_user", username="c" * 51, email="v", password_hash="h"),
        # a deleted user's name is free again
        _req(7, "delete_user", user_id=2),
        _req(8, "create_user", username="bo", email="bo@example.test", password_hash="h"),
        _req(9, "delete_user", user_id=2),
        _req(10, "create_playlist", user_id=2, playlist_name="Mix"),
        # the user created at seq 1 gets id 3; its playlist gets id 13
        _req(11, "create_playlist", user_id=3, playlist_name="Mix"),
        _req(12, "create_playlist", user_id=3, playlist_name="Mix"),
        _req(13, "rename_playlist", playlist_id=11, playlist_name="Mix"),
        _req(14, "rename_playlist", playlist_id=10, playlist_name="Mix"),
        _req(15, "rename_playlist", playlist_id=10, playlist_name="Old"),
        _req(16, "rename_playlist", playlist_id=11, playlist_name="Mix"),
        _req(17, "add_song", playlist_id=10, track_id="t1"),
        _req(18, "add_song", playlist_id=10, track_id="nope"),
        _req(19, "remove_song", playlist_id=10, track_id="t3"),
        _req(20, "remove_song", playlist_id=10, track_id="t1"),
        _req(21, "remove_song", playlist_id=10, track_id="t1"),
        _req(22, "add_song", playlist_id=10, track_id="t1"),
        # lowest-id playlist named Mix is now 11 (renamed at 16)
        _req(23, "add_top_song", playlist_name="Mix", genre="pop"),
        _req(24, "add_top_song", playlist_name="Mix", genre="pop"),
        _req(25, "add_top_song", playlist_name="Mix", genre="Pop"),
        _req(26, "remove_top_song", username="ann", playlist_name="Mix", genre="pop"),
        _req(27, "remove_top_song", username="ann", playlist_name="Mix", genre="pop"),
        _req(28, "delete_playlist", playlist_id=13),
        _req(29, "delete_playlist", playlist_id=13),
        _req(30, "add_song", playlist_id=13, track_id="t1"),
        _req(31, "delete_user", user_id=1),
        _req(32, "add_song", playlist_id=11, track_id="t1"),
        _req(33, "rename_playlist", playlist_id=0, playlist_name="X"),
        _req(34, "unknown_op"),
    ]
    requests = spark.createDataFrame(log, S.API_REQUESTS)
    _, got = _check_against_model(state, requests)
    assert [got[i]["status"] for i in (1, 2, 3, 4, 5, 6)] == ["ok", "conflict", "ok", "ok", "invalid", "too_long"]
    assert [got[i]["status"] for i in (7, 8, 9, 10)] == ["ok", "ok", "not_found", "fk_violation"]
    assert got[11]["playlist_id"] == 13 and got[12]["status"] == "conflict"
    assert [got[i]["status"] for i in (13, 14, 15, 16)] == ["conflict", "ok", "ok", "ok"]
    assert got[24]["status"] == "conflict" and got[25]["status"] == "not_found"
    assert got[23]["playlist_id"] == 11 and got[23]["track_id"] == "t3"
    assert [got[i]["status"] for i in (31, 32, 33, 34)] == ["ok", "fk_violation", "invalid", "invalid"]


def test_crud_round_trip_restores_tables(spark, small_dir):
    cat = loaded_catalog(spark, small_dir)
    state = initial_state(spark, cat.app_users, cat.playlists, cat.playlist_songs, cat.songs)
    report, result = crud_round_trip(spark, state, dt.datetime(2024, 3, 1))
    for row in report.collect():
        assert row["rows_before"] == row["rows_after"], row
    assert tables_equal(state.app_users, result.app_users)
    assert tables_equal(state.playlists, result.playlists)
    assert tables_equal(state.playlist_songs, result.playlist_songs)
    statuses = [r["status"] for r in result.outcomes.orderBy("seq").collect()]
    assert statuses == ["ok"] * 7
