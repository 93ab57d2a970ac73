"""A plain-Python model of the change requests, applied strictly one at a time.

Used by the tests as the brute-force version of the Spark change job.
"""

from __future__ import annotations


def _blank(v) -> bool:
    return v is None or v == ""


def _zero(v) -> bool:
    return v is None or v == 0


def best_by_genre(songs: list[dict]) -> dict:
    best: dict = {}
    for s in songs:
        key = (-s["popularity"], s["track_id"])
        cur = best.get(s["genre"])
        if cur is None or key < cur[0]:
            best[s["genre"]] = (key, s["track_id"])
    return {g: t for g, (_, t) in best.items()}


def apply_one_at_a_time(users, playlists, members, songs, requests):
    """Return (outcomes by seq, users, playlists, members) after every request in seq order.

    Playlists created here are reached by name only.

    users: {user_id: dict}; playlists: {playlist_id: dict}; members: {(playlist_id, track_id): date_added}.
    """
    users = {k: dict(v) for k, v in users.items()}
    playlists = {k: dict(v) for k, v in playlists.items()}
    members = dict(members)
    song_ids = {s["track_id"] for s in songs}
    best = best_by_genre(songs)
    next_user = max(users, default=0)
    next_playlist = known = max(playlists, default=0)
    out = {}
    for r in sorted(requests, key=lambda x: x["seq"]):
        op, t = r["op"], r["received_at"]
        status = None
        extra: dict = {}
        if op == "create_user":
            if _blank(r["username"]) or _blank(r["email"]) or _blank(r["password_hash"]):
                status = "invalid"
            elif len(r["username"]) > 50 or len(r["email"]) > 255:
                status = "too_long"
            elif any(u["username"] == r["username"] or u["email"] == r["email"] for u in users.values()):
                status = "conflict"
            else:
                next_user += 1
                users[next_user] = {"user_id": next_user, "username": r["username"], "email": r["email"]}
                status, extra = "ok", {"user_id": next_user}
        elif op == "delete_user":
            if _zero(r["user_id"]):
                status = "invalid"
            elif r["user_id"] not in users:
                status = "not_found"
            else:
                del users[r["user_id"]]
                gone = [p for p, v in playlists.items() if v["user_id"] == r["user_id"]]
                for p in gone:
                    del playlists[p]
                for k in [k for k in members if k[0] in gone]:
                    del members[k]
                status = "ok"
        elif op == "create_playlist":
            if _zero(r["user_id"]) or _blank(r["playlist_name"]):
                status = "invalid"
            elif len(r["playlist_name"]) > 120:
                status = "too_long"
            elif r["user_id"] not in users:
                status = "fk_violation"
            elif any(p["user_id"] == r["user_id"] and p["name"] == r["playlist_name"] for p in playlists.values()):
                status = "conflict"
            else:
                next_playlist += 1
                playlists[next_playlist] = {"user_id": r["user_id"], "name": r["playlist_name"], "updated_at": t}
                status, extra = "ok", {"playlist_id": next_playlist}
        elif op == "rename_playlist":
            pid = r["playlist_id"]
            if _zero(pid) or _blank(r["playlist_name"]):
                status = "invalid"
            elif len(r["playlist_name"]) > 120:
                status = "too_long"
            elif pid not in playlists or pid > known:
                status = "not_found"
            elif any(
                q != pid and p["user_id"] == playlists[pid]["user_id"] and p["name"] == r["playlist_name"]
                for q, p in playlists.items()
            ):
                status = "conflict"
            else:
                playlists[pid]["name"] = r["playlist_name"]
                playlists[pid]["updated_at"] = t
                status = "ok"
        elif op == "delete_playlist":
            pid = r["playlist_id"]
            if _zero(pid):
                status = "invalid"
            elif pid not in playlists or pid > known:
                status = "not_found"
            else:
                del playlists[pid]
                for k in [k for k in members if k[0] == pid]:
                    del members[k]
                status = "ok"
        elif op == "add_song":
            pid, tr = r["playlist_id"], r["track_id"]
            if _zero(pid) or _blank(tr):
                status = "invalid"
            elif pid not in playlists or pid > known or tr not in song_ids:
                status = "fk_violation"
            else:
                members.setdefault((pid, tr), t)
                playlists[pid]["updated_at"] = t
                status, extra = "ok", {"date_added": members[(pid, tr)]}
        elif op == "remove_song":
            pid, tr = r["playlist_id"], r["track_id"]
            if _zero(pid) or _blank(tr):
                status = "invalid"
            elif (pid, tr) not in members or pid > known:
                status = "not_found"
            else:
                del members[(pid, tr)]
                playlists[pid]["updated_at"] = t
                status = "ok"
        elif op == "add_top_song":
            song = best.get(r["genre"]) if r["genre"] is not None else None
            named = [p for p, v in playlists.items() if v["name"] == r["playlist_name"]]
            if r["playlist_name"] is None or song is None or not named:
                status = "not_found"
            else:
                pid = min(named)
                extra = {"playlist_id": pid, "track_id": song}
                if (pid, song) in members:
                    status = "conflict"
                else:
                    members[(pid, song)] = t
                    status = "ok"
        elif op == "remove_top_song":
            song = best.get(r["genre"]) if r["genre"] is not None else None
            owner = [u for u, v in users.items() if v["username"] == r["username"]]
            pids = [
                p for p, v in playlists.items() if owner and v["user_id"] == owner[0] and v["name"] == r["playlist_name"]
            ]
            if song is not None and pids and (pids[0], song) in members:
                del members[(pids[0], song)]
                status = "ok"
            else:
                status = "not_found"
        else:
            status = "invalid"
        out[r["seq"]] = (status, extra)
    return out, users, playlists, members
