"""Applying change requests to the user tables, exactly as if one at a time.

A request log is a DataFrame of requests ordered by a unique ``seq``.  Each
request sees the state left by every earlier one: a user deleted at seq 10
frees its username for a sign-up at seq 11, a playlist renamed at seq 12
conflicts with a rename at seq 13, and so on.  Running the log request by
request would put the whole log through one task, so it is solved instead as
a fixpoint over whole-log DataFrame operations:

1. Start from a guess of every request's status (each decided against the
   initial tables).
2. From the statuses, build the state timeline: every version of every user,
   playlist name and membership as an interval ``[from_seq, to_seq)``.
3. Decide every request again against the state just before its ``seq``,
   found with interval joins on the entity keys.
4. Repeat until no status changes.

A fixed point is the sequential result: by induction on ``seq``, each
request's status is the one it gets from the state its predecessors leave.
Each round fixes at least the earliest wrong status, so it terminates, and
in practice a few rounds suffice because chains of dependent requests are
short.  Statuses are written to the checkpoint folder after every round so
the plan does not grow with the number of rounds.

Statuses: ``ok``, ``invalid`` (a required field missing, ``""`` or 0; nothing
is trimmed), ``too_long``, ``not_found``, ``conflict`` (a unique key taken)
and ``fk_violation`` (a parent missing).
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.keys import assign_ids
from cadenza.session import scratch_path

log = logging.getLogger(__name__)

# Sequence value meaning "still there after the last request".
FOREVER = 1 << 62

OPS = [
    "create_user",
    "delete_user",
    "create_playlist",
    "rename_playlist",
    "delete_playlist",
    "add_song",
    "remove_song",
    "add_top_song",
    "remove_top_song",
]

REQUEST_COLUMNS = [
    "seq",
    "batch_no",
    "received_at",
    "op",
    "user_id",
    "username",
    "email",
    "password_hash",
    "playlist_id",
    "playlist_name",
    "track_id",
    "genre",
]


@dataclass(frozen=True)
class UserState:
    """The user tables a request log applies to, plus the songs it may reference."""

    app_users: DataFrame
    playlists: DataFrame
    playlist_songs: DataFrame
    songs: DataFrame  # track_id, genre, popularity
    last_user_id: int
    last_playlist_id: int
    # The largest playlist id a request can name.  Playlists created by the log get
    # larger ids, which their clients do not know yet, so only their names reach them.
    known_playlist_id: int = FOREVER


@dataclass(frozen=True)
class ChangeResult:
    outcomes: DataFrame  # seq, batch_no, op, status and the columns each op returns
    app_users: DataFrame
    playlists: DataFrame
    playlist_songs: DataFrame
    last_user_id: int
    last_playlist_id: int
    rounds: int
    playlist_names: DataFrame  # playlist_id, user_id, name and the requests [from_seq, to_seq) it was in force
    user_versions: DataFrame  # every user row with its [from_seq, to_seq)
    playlist_lives: DataFrame  # every playlist with created_date, its first updated_at, from_seq and death_seq
    memberships: DataFrame  # every membership row with its [from_seq, to_seq)
    touches: DataFrame  # playlist_id, seq, received_at of every request that set updated_at


def _blank_text(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def _zero_id(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(0))


def best_songs(songs: DataFrame) -> DataFrame:
    """(genre, best_track): per exact genre the most popular song, ties to the smallest track_id."""
    return songs.groupBy("genre").agg(
        F.min(F.struct((-F.col("popularity")).alias("p"), F.col("track_id").alias("t"))).alias("_b")
    ).select("genre", F.col("_b.t").alias("best_track"))


def static_status(req: DataFrame, songs: DataFrame, known_playlist_id: int = FOREVER) -> DataFrame:
    """Statuses that do not depend on the state: field checks, lengths, unknown songs and genres.

    Returns the requests with ``pre`` (a final status, or null when the state
    decides) and ``best_track`` for the top-song ops.
    """
    best = best_songs(songs)
    song_ids = songs.select(F.col("track_id").alias("_song")).distinct()
    r = req.join(best, "genre", "left").join(song_ids, F.col("track_id") == F.col("_song"), "left")
    op = F.col("op")
    name_len = F.char_length("playlist_name")
    unknown = F.col("playlist_id") > F.lit(known_playlist_id)
    pre = (
        F.when(~op.isin(*OPS) | op.isNull(), F.lit("invalid"))
        .when(
            (op == "create_user")
            & (_blank_text("username") | _blank_text("email") | _blank_text("password_hash")),
            F.lit("invalid"),
        )
        .when(
            (op == "create_user") & ((F.char_length("username") > 50) | (F.char_length("email") > 255)),
            F.lit("too_long"),
        )
        .when(op.isin("delete_user") & _zero_id("user_id"), F.lit("invalid"))
        .when((op == "create_playlist") & (_zero_id("user_id") | _blank_text("playlist_name")), F.lit("invalid"))
        .when((op == "rename_playlist") & (_zero_id("playlist_id") | _blank_text("playlist_name")), F.lit("invalid"))
        .when(op.isin("create_playlist", "rename_playlist") & (name_len > 120), F.lit("too_long"))
        .when((op == "delete_playlist") & _zero_id("playlist_id"), F.lit("invalid"))
        .when(op.isin("add_song", "remove_song") & (_zero_id("playlist_id") | _blank_text("track_id")), F.lit("invalid"))
        .when((op == "add_song") & (F.col("_song").isNull() | unknown), F.lit("fk_violation"))
        .when(op.isin("rename_playlist", "delete_playlist", "remove_song") & unknown, F.lit("not_found"))
        .when(
            op.isin("add_top_song", "remove_top_song")
            & (F.col("playlist_name").isNull() | F.col("genre").isNull() | F.col("best_track").isNull()),
            F.lit("not_found"),
        )
        .when((op == "remove_top_song") & F.col("username").isNull(), F.lit("not_found"))
    )
    return r.withColumn("pre", pre).drop("_song")


# ------------------------------------------------------------ state timeline


def _first_after(events: DataFrame, key: str, alias: str) -> DataFrame:
    """(key, alias): the earliest event seq per key."""
    return events.groupBy(key).agg(F.min("seq").alias(alias))


def created_user_ids(state: UserState, with_status: DataFrame) -> DataFrame:
    """(seq, new_user_id) for accepted sign-ups: ids continue above the last one, in seq order."""
    accepted = with_status.where((F.col("op") == "create_user") & (F.col("status") == "ok")).select("seq")
    created, _ = assign_ids(accepted, ["seq"], "new_user_id", start=state.last_user_id)
    return _write(created, "created_users")


def created_playlist_ids(state: UserState, with_status: DataFrame) -> DataFrame:
    """(seq, new_playlist_id) for accepted playlist creations, in seq order."""
    accepted = with_status.where((F.col("op") == "create_playlist") & (F.col("status") == "ok")).select("seq")
    created, _ = assign_ids(accepted, ["seq"], "new_playlist_id", start=state.last_playlist_id)
    return _write(created, "created_playlists")


def user_versions(state: UserState, with_status: DataFrame, created_ids: DataFrame) -> DataFrame:
    """Every user with [from_seq, to_seq), given ``created_ids`` (seq, new_user_id)."""
    created = with_status.join(created_ids, "seq").select("seq", "username", "email", "password_hash", "received_at", "new_user_id")
    base = state.app_users.select(
        "user_id", "username", "email", "password_hash", "created_at", F.lit(0).cast("long").alias("from_seq")
    ).unionByName(
        created.select(
            F.col("new_user_id").alias("user_id"),
            "username",
            "email",
            "password_hash",
            F.col("received_at").alias("created_at"),
            F.col("seq").alias("from_seq"),
        )
    )
    deletes = with_status.where((F.col("op") == "delete_user") & (F.col("status") == "ok")).select("user_id", "seq")
    ends = base.select("user_id", "from_seq").join(deletes, "user_id").where(F.col("seq") > F.col("from_seq"))
    ends = ends.groupBy("user_id", "from_seq").agg(F.min("seq").alias("to_seq"))
    return base.join(ends, ["user_id", "from_seq"], "left").withColumn(
        "to_seq", F.coalesce("to_seq", F.lit(FOREVER))
    )


def playlist_versions(
    state: UserState, with_status: DataFrame, users: DataFrame, created_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Every (playlist, name) version with [from_seq, to_seq), its owner and death.

    Returns (versions, births) where births holds one row per playlist with
    owner, created_date, updated_at, from_seq and death_seq.
    """
    created = with_status.join(created_ids, "seq").select("seq", "user_id", "playlist_name", "received_at", "new_playlist_id")
    births = state.playlists.select(
        "playlist_id", "user_id", "name", "created_date", "updated_at", F.lit(0).cast("long").alias("from_seq")
    ).unionByName(
        created.select(
            F.col("new_playlist_id").alias("playlist_id"),
            "user_id",
            F.col("playlist_name").alias("name"),
            F.to_date("received_at").alias("created_date"),
            F.col("received_at").alias("updated_at"),
            F.col("seq").alias("from_seq"),
        )
    )
    deletes = with_status.where((F.col("op") == "delete_playlist") & (F.col("status") == "ok")).select(
        "playlist_id", "seq"
    )
    own_end = (
        births.select("playlist_id", "from_seq")
        .join(deletes, "playlist_id")
        .where(F.col("seq") > F.col("from_seq"))
        .groupBy("playlist_id")
        .agg(F.min("seq").alias("deleted_seq"))
    )
    # A user's deletion cascades to the playlists it owned at that moment.
    owner_end = users.where(F.col("to_seq") < FOREVER).select(
        "user_id", F.col("from_seq").alias("owner_from"), F.col("to_seq").alias("owner_to")
    )
    births = (
        births.join(own_end, "playlist_id", "left")
        .join(owner_end, "user_id", "left")
        .withColumn(
            "owner_death",
            F.when(
                (F.col("owner_to") > F.col("from_seq")) & (F.col("owner_from") <= F.col("from_seq")),
                F.col("owner_to"),
            ),
        )
        .withColumn(
            "death_seq",
            F.least(F.coalesce("deleted_seq", F.lit(FOREVER)), F.coalesce("owner_death", F.lit(FOREVER))),
        )
        .drop("deleted_seq", "owner_from", "owner_to", "owner_death")
    )
    renames = with_status.where((F.col("op") == "rename_playlist") & (F.col("status") == "ok")).select(
        "playlist_id", F.col("playlist_name").alias("name"), F.col("seq").alias("from_seq")
    )
    starts = births.select("playlist_id", "name", "from_seq").unionByName(renames)
    lives = births.select("playlist_id", "user_id", F.col("from_seq").alias("birth_seq"), "death_seq")
    w = Window.partitionBy("playlist_id").orderBy("from_seq")
    versions = (
        starts.join(lives, "playlist_id")
        .where((F.col("from_seq") >= F.col("birth_seq")) & (F.col("from_seq") < F.col("death_seq")))
        .withColumn("to_seq", F.coalesce(F.lead("from_seq").over(w), F.col("death_seq")))
        .withColumn("to_seq", F.least("to_seq", "death_seq"))
        .select("playlist_id", "user_id", "name", "from_seq", "to_seq")
    )
    return versions, births


def membership_versions(state: UserState, with_status: DataFrame, births: DataFrame) -> DataFrame:
    """Every membership with [from_seq, to_seq) and the date_added it had."""
    given = state.playlist_songs.select(
        "playlist_id", "track_id", F.lit(0).cast("long").alias("seq"), F.col("date_added").alias("at"),
        F.lit(True).alias("is_add"),
    )
    # Membership state after an event does not depend on whether a removal
    # found anything (absent either way) or whether a top-song add conflicted
    # (present either way), so the timeline uses every resolved event.  That
    # keeps chains of requests on one membership out of the fixpoint.
    ok = F.col("status") == "ok"
    resolved = F.col("target_playlist").isNotNull()
    adds = with_status.where(ok & (F.col("op") == "add_song")).select(
        "playlist_id", "track_id", "seq", F.col("received_at").alias("at"), F.lit(True).alias("is_add")
    )
    top_adds = with_status.where(resolved & (F.col("op") == "add_top_song") & F.col("status").isin("ok", "conflict")).select(
        F.col("target_playlist").alias("playlist_id"), F.col("best_track").alias("track_id"), "seq",
        F.col("received_at").alias("at"), F.lit(True).alias("is_add"),
    )
    removes = with_status.where(F.col("pre").isNull() & (F.col("op") == "remove_song")).select(
        "playlist_id", "track_id", "seq", F.col("received_at").alias("at"), F.lit(False).alias("is_add")
    )
    top_removes = with_status.where(resolved & (F.col("op") == "remove_top_song")).select(
        F.col("target_playlist").alias("playlist_id"), F.col("best_track").alias("track_id"), "seq",
        F.col("received_at").alias("at"), F.lit(False).alias("is_add"),
    )
    events = given.unionByName(adds).unionByName(top_adds).unionByName(removes).unionByName(top_removes)
    w = Window.partitionBy("playlist_id", "track_id").orderBy("seq")
    marked = (
        events.withColumn("_prev", F.lag("is_add").over(w))
        .withColumn("_start", F.col("is_add") & (F.col("_prev").isNull() | ~F.col("_prev")))
        .withColumn("_run", F.sum(F.col("_start").cast("int")).over(w))
        .where(F.col("_run") > 0)
    )
    runs = marked.groupBy("playlist_id", "track_id", "_run").agg(
        F.min(F.when(F.col("_start"), F.struct("seq", "at"))).alias("_s"),
        F.min(F.when(~F.col("is_add"), F.col("seq"))).alias("_end"),
    )
    deaths = births.select("playlist_id", "death_seq")
    return runs.join(deaths, "playlist_id", "left").select(
        "playlist_id",
        "track_id",
        F.col("_s.seq").alias("from_seq"),
        F.least(
            F.coalesce("_end", F.lit(FOREVER)), F.coalesce("death_seq", F.lit(FOREVER))
        ).alias("to_seq"),
        F.col("_s.at").alias("date_added"),
    ).where(F.col("from_seq") < F.col("to_seq"))


# ------------------------------------------------------------ deciding


def _alive_at(versions: DataFrame, req: DataFrame, on: list[tuple[str, str]], cols: list[str], prefix: str) -> DataFrame:
    """Left-join to each request the version alive just before its seq, matching ``on`` pairs."""
    v = versions.select(
        *[F.col(vc).alias(f"{prefix}{vc}") for vc in {vc for _, vc in on} | set(cols) | {"from_seq", "to_seq"}]
    )
    cond = None
    for rc, vc in on:
        term = F.col(rc) == F.col(f"{prefix}{vc}")
        cond = term if cond is None else cond & term
    # A version made by request f is seen from f + 1 on; one ended by request e
    # is still seen by e itself, which is the request that ends it.
    cond = cond & (F.col(f"{prefix}from_seq") < F.col("seq")) & (F.col("seq") <= F.col(f"{prefix}to_seq"))
    return req.join(v, cond, "left")


# Which ops read which part of the state.
USER_LOOKUP_OPS = frozenset({"create_user", "delete_user", "create_playlist", "remove_top_song"})
PLAYLIST_LOOKUP_OPS = frozenset(
    {"create_playlist", "rename_playlist", "delete_playlist", "add_song", "add_top_song", "remove_top_song"}
)
MEMBER_OPS = frozenset({"add_song", "remove_song", "add_top_song", "remove_top_song"})


def _static_users(state: UserState) -> DataFrame:
    return state.app_users.select(
        "user_id", "username", "email", "password_hash", "created_at",
        F.lit(0).cast("long").alias("from_seq"), F.lit(FOREVER).cast("long").alias("to_seq"),
    )


def _static_playlists(state: UserState) -> tuple[DataFrame, DataFrame]:
    births = state.playlists.select(
        "playlist_id", "user_id", "name", "created_date", "updated_at",
        F.lit(0).cast("long").alias("from_seq"), F.lit(FOREVER).cast("long").alias("death_seq"),
    )
    names = births.select("playlist_id", "user_id", "name", "from_seq", F.col("death_seq").alias("to_seq"))
    return names, births


def build_timelines(
    state: UserState,
    with_status: DataFrame,
    created_users: DataFrame,
    created_playlists: DataFrame,
    present: frozenset[str] = frozenset(OPS),
) -> dict:
    """The state timelines the statuses imply, written once so several lookups can read them.

    A part no present op can change or read is left as the given table,
    valid from the start to the end of the log.
    """
    need_members = bool(present & MEMBER_OPS)
    need_playlists = bool(present & PLAYLIST_LOOKUP_OPS) or need_members or "delete_playlist" in present
    need_users = bool(present & USER_LOOKUP_OPS) or (need_playlists and "delete_user" in present)
    users = _write(user_versions(state, with_status, created_users), "users") if need_users else _static_users(state)
    if need_playlists:
        playlists, births = playlist_versions(state, with_status, users, created_playlists)
        births = _write(births, "births")
        playlists = _write(playlists, "playlist_names")
    else:
        playlists, births = _static_playlists(state)
    members = _write(membership_versions(state, with_status, births), "members") if need_members else None
    return {
        "users": users,
        "playlists": playlists,
        "births": births,
        "members": members,
        "created_users": created_users,
        "created_playlists": created_playlists,
        "with_status": with_status,
        "complete": need_users and need_playlists,
    }


def _no_ids(pre: DataFrame, col: str) -> DataFrame:
    return pre.where(F.lit(False)).select("seq", F.lit(None).cast("long").alias(col))


def decide_statuses(
    state: UserState,
    pre: DataFrame,
    statuses: DataFrame,
    created_users: DataFrame | None = None,
    created_playlists: DataFrame | None = None,
    present: frozenset[str] = frozenset(OPS),
) -> tuple[DataFrame, dict]:
    """One round: the status of every request against the state the current statuses imply.

    ``pre`` holds the requests with their static checks; ``statuses`` holds
    (seq, status, target_playlist) from the previous round.  Ids of created
    users and playlists are recomputed unless passed in (when no creation
    changed its status since they were computed).  ``present`` names the ops
    in the log: lookups no present op needs are skipped.
    """
    with_status = pre.join(statuses, "seq")
    if created_users is None:
        created_users = created_user_ids(state, with_status) if "create_user" in present else _no_ids(pre, "new_user_id")
    if created_playlists is None:
        created_playlists = (
            created_playlist_ids(state, with_status) if "create_playlist" in present else _no_ids(pre, "new_playlist_id")
        )
    context = build_timelines(state, with_status, created_users, created_playlists, present)
    users, playlists, members = context["users"], context["playlists"], context["members"]

    need = pre.where(F.col("pre").isNull())
    ops = F.col("op")
    base = need

    def only(*names: str) -> DataFrame:
        """The open requests of the named ops, so that a lookup carries no others."""
        return need.where(ops.isin(*names))

    # User alive by id (delete_user, create_playlist).
    if present & {"delete_user", "create_playlist"}:
        r = _alive_at(users, only("delete_user", "create_playlist").select("seq", "user_id"), [("user_id", "user_id")], [], "u_")
        base = base.join(r.groupBy("seq").agg(F.max(F.col("u_user_id").isNotNull()).alias("user_alive")), "seq", "left")
    else:
        base = base.withColumn("user_alive", F.lit(None).cast("boolean"))
    # Username or email taken (create_user); user by username (remove_top_song).
    if present & {"create_user", "remove_top_song"}:
        by_name = _alive_at(users, only("create_user", "remove_top_song").select("seq", "username"), [("username", "username")], ["user_id"], "n_")
        base = base.join(by_name.groupBy("seq").agg(F.min("n_user_id").alias("named_user")), "seq", "left")
    else:
        base = base.withColumn("named_user", F.lit(None).cast("long"))
    if "create_user" in present:
        by_mail = _alive_at(users, only("create_user").select("seq", "email"), [("email", "email")], ["user_id"], "e_")
        base = base.join(by_mail.groupBy("seq").agg(F.max(F.col("e_user_id").isNotNull()).alias("email_taken")), "seq", "left")
    else:
        base = base.withColumn("email_taken", F.lit(None).cast("boolean"))
    # Playlist alive by id, with owner (rename, delete_playlist, add_song).
    if present & {"rename_playlist", "delete_playlist", "add_song"}:
        by_id = only("rename_playlist", "delete_playlist", "add_song").select("seq", "playlist_id")
        pl = _alive_at(playlists, by_id, [("playlist_id", "playlist_id")], ["user_id"], "p_")
        pl = pl.groupBy("seq").agg(F.min("p_user_id").alias("owner"), F.max(F.col("p_playlist_id").isNotNull()).alias("pl_alive"))
        base = base.join(pl, "seq", "left")
    else:
        base = base.withColumn("owner", F.lit(None).cast("long")).withColumn("pl_alive", F.lit(None).cast("boolean"))

    # The owner to look a name up under: the creator, the renamed playlist's
    # owner, or the user named by a top-song removal.
    base = base.withColumn(
        "name_owner",
        F.when(ops == "create_playlist", F.col("user_id"))
        .when(ops == "rename_playlist", F.col("owner"))
        .when(ops == "remove_top_song", F.col("named_user")),
    )
    if present & {"create_playlist", "rename_playlist", "remove_top_song"}:
        same = _alive_at(
            playlists,
            base.where("name_owner IS NOT NULL").select("seq", "name_owner", "playlist_name", F.col("playlist_id").alias("self_id")),
            [("name_owner", "user_id"), ("playlist_name", "name")],
            ["playlist_id"],
            "s_",
        )
        same = same.groupBy("seq").agg(
            F.max(
                F.col("s_playlist_id").isNotNull() & (F.col("s_playlist_id") != F.coalesce(F.col("self_id"), F.lit(-1)))
            ).alias("name_taken_other"),
            F.min("s_playlist_id").alias("owned_named"),
        )
        base = base.join(same, "seq", "left")
    else:
        base = base.withColumn("name_taken_other", F.lit(None).cast("boolean")).withColumn(
            "owned_named", F.lit(None).cast("long")
        )
    if "add_top_song" in present:
        lowest = lowest_named(playlists, base.where(ops == "add_top_song").select("seq", "playlist_name"))
        base = base.join(lowest, "seq", "left")
    else:
        base = base.withColumn("lowest_named", F.lit(None).cast("long"))
    base = base.withColumn(
        "target_playlist",
        F.when(ops == "add_top_song", F.col("lowest_named"))
        .when(ops == "remove_top_song", F.col("owned_named"))
        .when(ops.isin("add_song", "remove_song"), F.col("playlist_id")),
    ).withColumn(
        "target_track",
        F.when(ops.isin("add_top_song", "remove_top_song"), F.col("best_track")).otherwise(F.col("track_id")),
    )
    if members is not None:
        mem = _alive_at(
            members,
            base.where("target_playlist IS NOT NULL").select("seq", "target_playlist", "target_track"),
            [("target_playlist", "playlist_id"), ("target_track", "track_id")],
            ["date_added"],
            "m_",
        )
        mem = mem.groupBy("seq").agg(
            F.max(F.col("m_from_seq").isNotNull()).alias("member"), F.min("m_date_added").alias("member_since")
        )
        base = base.join(mem, "seq", "left")
    else:
        base = base.withColumn("member", F.lit(None).cast("boolean")).withColumn(
            "member_since", F.lit(None).cast("timestamp")
        )

    def t(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    status = (
        F.when(ops == "create_user", F.when(F.col("named_user").isNotNull() | t("email_taken"), "conflict").otherwise("ok"))
        .when(ops == "delete_user", F.when(t("user_alive"), "ok").otherwise("not_found"))
        .when(
            ops == "create_playlist",
            F.when(~t("user_alive"), "fk_violation").when(t("name_taken_other"), "conflict").otherwise("ok"),
        )
        .when(
            ops == "rename_playlist",
            F.when(~t("pl_alive"), "not_found").when(t("name_taken_other"), "conflict").otherwise("ok"),
        )
        .when(ops == "delete_playlist", F.when(t("pl_alive"), "ok").otherwise("not_found"))
        .when(ops == "add_song", F.when(t("pl_alive"), "ok").otherwise("fk_violation"))
        .when(ops == "remove_song", F.when(t("member"), "ok").otherwise("not_found"))
        .when(
            ops == "add_top_song",
            F.when(F.col("lowest_named").isNull(), "not_found").when(t("member"), "conflict").otherwise("ok"),
        )
        .when(ops == "remove_top_song", F.when(t("member"), "ok").otherwise("not_found"))
    )
    decided = base.select(
        "seq", status.alias("status"), "target_playlist", F.col("member_since"),
    )
    fixed = pre.where(F.col("pre").isNotNull()).select(
        "seq", F.col("pre").alias("status"), F.lit(None).cast("long").alias("target_playlist"),
        F.lit(None).cast("timestamp").alias("member_since"),
    )
    return decided.unionByName(fixed), context


def _blocks(first: str, end: str, levels: int) -> Column:
    """The aligned blocks (level, number) that [first, end) consists of, at most two per level of 2**level numbers."""
    low = f"shiftright({first} + shiftleft(1L, l) - 1, l)"
    high = f"shiftright({end}, l)"
    return F.expr(
        f"""filter(flatten(transform(sequence(0, {levels}), l -> array(
            IF({low} < {high} AND {low} % 2 = 1, struct(l AS level, {low} AS number), NULL),
            IF({low} < {high} AND {high} % 2 = 1, struct(l AS level, {high} - 1 AS number), NULL)))), b -> b IS NOT NULL)"""
    )


def lowest_named(playlists: DataFrame, req: DataFrame) -> DataFrame:
    """(seq, lowest_named): the smallest playlist id named exactly ``playlist_name`` just before seq.

    The time a playlist holds its name is cut into aligned blocks, two per power of
    two at most, and each name keeps one smallest id per block.  A request looks up
    the one block of each size that holds its moment.  So its cost depends on the
    log's length only by its logarithm, however many playlists take a name in turns.
    """
    last = req.agg(F.max("seq")).first()[0] or 0
    levels = int(last).bit_length()
    # A request sees names given before it, up to the one that ends them.
    held = playlists.where(F.col("from_seq") < last).select(
        F.col("name").alias("playlist_name"), "playlist_id", (F.col("from_seq") + 1).alias("_first"),
        (F.least("to_seq", F.lit(last)) + 1).alias("_end"),
    )
    lowest = (
        held.select("playlist_name", "playlist_id", F.explode(_blocks("_first", "_end", levels)).alias("_block"))
        .groupBy("playlist_name", "_block")
        .agg(F.min("playlist_id").alias("_lowest"))
    )
    around = F.expr(f"transform(sequence(0, {levels}), l -> struct(l AS level, shiftright(seq, l) AS number))")
    found = req.select("seq", "playlist_name", F.explode(around).alias("_block")).join(lowest, ["playlist_name", "_block"])
    return found.groupBy("seq").agg(F.min("_lowest").alias("lowest_named"))


def _write(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _narrowed(state: UserState, pre: DataFrame) -> UserState:
    """The state with only the memberships of tracks some request can touch.

    Requests reach memberships through their own track or a genre's best
    song, so memberships of other tracks never change a status; the rounds
    work on this smaller table and the full one is used once at the end.
    """
    touched = (
        pre.select(F.col("track_id").alias("t"))
        .unionByName(pre.select(F.col("best_track").alias("t")))
        .where(F.col("t").isNotNull())
        .distinct()
    )
    members = state.playlist_songs.join(touched, F.col("track_id") == F.col("t"), "left_semi")
    return UserState(
        state.app_users, state.playlists, _write(members, "touched_members"), state.songs,
        state.last_user_id, state.last_playlist_id, state.known_playlist_id,
    )


def apply_requests(state: UserState, requests: DataFrame, max_rounds: int | None = None) -> ChangeResult:
    """Apply a request log to the user tables, one request at a time in ``seq`` order.

    Returns the outcome of every request and the tables after the last one.
    ``max_rounds`` only bounds runaway inputs; the loop stops by itself when
    the statuses are stable, and raises if the bound is hit first.
    """
    req = requests.select(*REQUEST_COLUMNS)
    pre = _write(static_status(req, state.songs, state.known_playlist_id), "requests")
    ops = pre.select("seq", "op")
    # The ops in the log: at most one row per known op.
    present = frozenset(r["op"] for r in pre.where(F.col("op").isin(*OPS)).select("op").distinct().collect())
    rounds_state = _narrowed(state, pre)
    # First round: decide every request against the initial tables only.
    nothing = pre.select(
        "seq",
        F.lit("pending").alias("status"),
        F.lit(None).cast("long").alias("target_playlist"),
        F.lit(None).cast("timestamp").alias("member_since"),
    )
    statuses = _write(nothing, "statuses")
    reuse_users = reuse_playlists = None
    rounds = 0
    while True:
        rounds += 1
        started = time.time()
        new, context = decide_statuses(rounds_state, pre, statuses, reuse_users, reuse_playlists, present)
        new = _write(new, "statuses")
        diff = (
            new.alias("n")
            .join(statuses.alias("o"), "seq")
            .where(
                ~F.col("n.status").eqNullSafe(F.col("o.status"))
                | ~F.col("n.target_playlist").eqNullSafe(F.col("o.target_playlist"))
            )
            .join(ops, "seq")
            .groupBy("op")
            .count()
            .collect()
        )
        by_op = {r["op"]: r["count"] for r in diff}
        changed = sum(by_op.values())
        log.info("change round %d: %d statuses changed (%.1fs)", rounds, changed, time.time() - started)
        statuses = new
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"request log did not settle within {max_rounds} rounds")
        # Ids of created rows depend only on which creations are accepted.
        reuse_users = context["created_users"] if not by_op.get("create_user") else None
        reuse_playlists = context["created_playlists"] if not by_op.get("create_playlist") else None
    # The final tables: every timeline, over the full membership table.  The
    # last round already built the user and playlist timelines from these
    # statuses when its ops needed them; only the rest is built again.
    with_status = pre.join(statuses, "seq")
    if context["complete"]:
        final = dict(context)
        final["with_status"] = with_status
        final["members"] = _write(membership_versions(state, with_status, context["births"]), "members")
    else:
        final = build_timelines(state, with_status, context["created_users"], context["created_playlists"])
    return _result(state, pre, statuses, final, rounds)


def _result(state: UserState, pre: DataFrame, statuses: DataFrame, context: dict, rounds: int) -> ChangeResult:
    users = context["users"]
    playlists = context["playlists"]
    births = context["births"]
    members = context["members"]
    with_status = context["with_status"]
    final_users = users.where(F.col("to_seq") == FOREVER).select(
        "user_id", "username", "email", "password_hash", "created_at"
    )
    touched = with_status.where(
        (F.col("status") == "ok") & F.col("op").isin("add_song", "remove_song", "rename_playlist")
    ).select("playlist_id", "seq", "received_at")
    touches = touched.groupBy("playlist_id").agg(F.max(F.struct("seq", "received_at")).alias("_t"))
    final_names = playlists.where(F.col("to_seq") == FOREVER).select("playlist_id", "user_id", "name")
    final_playlists = (
        final_names.join(births.select("playlist_id", "created_date", "updated_at"), "playlist_id")
        .join(touches, "playlist_id", "left")
        .select(
            "playlist_id",
            "user_id",
            "name",
            "created_date",
            F.coalesce(F.col("_t.received_at"), F.col("updated_at")).alias("updated_at"),
        )
    )
    final_members = members.where(F.col("to_seq") == FOREVER).select("playlist_id", "track_id", "date_added")
    out = (
        pre.select("seq", "batch_no", "op", "received_at", "playlist_name", "best_track")
        .join(statuses, "seq")
        .join(context["created_users"], "seq", "left")
        .join(context["created_playlists"], "seq", "left")
    )
    ok = F.col("status") == "ok"
    op = F.col("op")
    outcomes = out.select(
        "seq",
        "batch_no",
        "op",
        "status",
        F.when(ok & (op == "create_user"), F.col("new_user_id")).alias("user_id"),
        F.when(ok & (op == "create_user"), F.col("received_at")).alias("created_at"),
        F.when(ok & (op == "create_playlist"), F.col("new_playlist_id"))
        .when(op == "add_top_song", F.col("target_playlist"))
        .alias("playlist_id"),
        F.when(ok & (op == "create_playlist"), F.to_date("received_at")).alias("created_date"),
        F.when(ok & op.isin("create_playlist", "rename_playlist"), F.col("received_at")).alias("updated_at"),
        F.when(ok & (op == "rename_playlist"), F.col("playlist_name")).alias("name"),
        F.when(ok & (op == "add_song"), F.coalesce(F.col("member_since"), F.col("received_at"))).alias("date_added"),
        F.when(op == "add_top_song", F.when(F.col("target_playlist").isNotNull(), F.col("best_track"))).alias(
            "track_id"
        ),
    )
    ids = final_users.agg(F.max("user_id")).collect()[0][0]
    pids = births.agg(F.max("playlist_id")).collect()[0][0]
    last_user = max(state.last_user_id, int(ids or 0), _max_created(context["created_users"], "new_user_id"))
    last_playlist = max(state.last_playlist_id, int(pids or 0))
    return ChangeResult(
        outcomes, final_users, final_playlists, final_members, last_user, last_playlist, rounds, playlists,
        users, births, members, touched,
    )


def _max_created(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).collect()[0][0]
    return int(v or 0)


def initial_state(
    spark: SparkSession,
    app_users: DataFrame,
    playlists: DataFrame,
    playlist_songs: DataFrame,
    songs: DataFrame,
    last_user_id: int = 0,
    last_playlist_id: int = 0,
) -> UserState:
    """Wrap the user tables; new ids continue above the larger of the last id issued and the largest stored."""
    max_user = app_users.agg(F.max("user_id")).collect()[0][0] or 0
    max_playlist = playlists.agg(F.max("playlist_id")).collect()[0][0] or 0
    return UserState(
        app_users=app_users,
        playlists=playlists,
        playlist_songs=playlist_songs,
        songs=songs.select("track_id", "genre", "popularity"),
        last_user_id=max(int(last_user_id), int(max_user)),
        last_playlist_id=max(int(last_playlist_id), int(max_playlist)),
        known_playlist_id=int(max_playlist),
    )
