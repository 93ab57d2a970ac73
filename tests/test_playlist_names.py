"""The names playlists have had, from the request log."""

from __future__ import annotations

from cadenza import jobs
from cadenza.sources.feed import read_table
from tests.sequential_model import apply_one_at_a_time

OPS = ["create_user", "delete_user", "create_playlist", "rename_playlist", "delete_playlist"]


def test_name_history_equals_the_names_after_each_request(spark, small_dir):
    users, playlists = (
        {r[0]: r.asDict() for r in read_table(spark, small_dir, name).collect()} for name in ("app_users", "playlists")
    )
    requests = [r.asDict() for r in read_table(spark, small_dir, "api_requests").orderBy("seq").collect() if r.op in OPS]
    _, _, left, _ = apply_one_at_a_time(dict(users), {k: dict(v) for k, v in playlists.items()}, {}, [], requests)
    found = jobs.playlist_name_history(spark, small_dir).orderBy("playlist_id", "version").collect()
    assert {r.playlist_id: r.name for r in found if r.valid_to is None} == {k: v["name"] for k, v in left.items()}
    assert {r.playlist_id: r.name for r in found if r.valid_from is None} == {k: v["name"] for k, v in playlists.items()}
    assert any(r.version > 1 for r in found)
    for before, after in zip(found, found[1:]):
        if before.playlist_id == after.playlist_id:
            assert (after.version, after.valid_from) == (before.version + 1, before.valid_to)
            assert after.name != before.name
        else:
            assert after.version == 1
