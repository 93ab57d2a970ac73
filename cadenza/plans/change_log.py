"""Reports on change requests, and commits of user tables as whole versions.

A version becomes visible only through the progress record written after it, so a
stopped commit is never seen.  :mod:`cadenza.plans.batches` applies a whole log with
one published state per batch.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza import schema as S
from cadenza.operators.changes import FOREVER, ChangeResult, UserState, apply_requests

_PROGRESS = "_progress"
OUTCOME_SCHEMA = (
    "seq bigint, batch_no int, op string, status string, user_id bigint, created_at timestamp, "
    "playlist_id bigint, created_date date, updated_at timestamp, name string, date_added timestamp, "
    "track_id string"
)


def _progress(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/{_PROGRESS}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def last_commit(spark: SparkSession, root: str):
    """The newest progress record under ``root`` (a Row), or None before the first commit."""
    prog = _progress(spark, root)
    if prog is None:
        return None
    rows = prog.orderBy(F.desc("last_batch_no"), F.desc("version")).limit(1).collect()
    return rows[0] if rows else None


def commit(spark: SparkSession, root: str, result: ChangeResult, last_batch_no: int) -> str:
    """Write a new version of the user tables and outcomes, then record the progress."""
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{version}"
    result.app_users.write.parquet(f"{path}/app_users")
    result.playlists.sortWithinPartitions("user_id").write.parquet(f"{path}/playlists")
    result.playlist_songs.sortWithinPartitions("playlist_id").write.parquet(f"{path}/playlist_songs")
    result.outcomes.write.parquet(f"{path}/outcomes")
    spark.createDataFrame(
        [(version, int(last_batch_no), int(result.last_user_id), int(result.last_playlist_id),
          dt.datetime.now(dt.timezone.utc))],
        "version string, last_batch_no int, last_user_id bigint, last_playlist_id bigint, committed_at timestamp",
    ).coalesce(1).write.parquet(f"{root}/{_PROGRESS}/{version}")
    return version


def committed_state(spark: SparkSession, root: str, songs: DataFrame, record, known_playlist_id: int = FOREVER) -> UserState:
    path = f"{root}/{record['version']}"
    return UserState(
        app_users=spark.read.schema(S.APP_USERS).parquet(f"{path}/app_users"),
        playlists=spark.read.schema(S.PLAYLISTS).parquet(f"{path}/playlists"),
        playlist_songs=spark.read.schema(S.PLAYLIST_SONGS).parquet(f"{path}/playlist_songs"),
        songs=songs.select("track_id", "genre", "popularity"),
        last_user_id=int(record["last_user_id"]),
        last_playlist_id=int(record["last_playlist_id"]),
        known_playlist_id=known_playlist_id,
    )


def all_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of every committed request."""
    prog = _progress(spark, root)
    if prog is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    versions = [r["version"] for r in prog.select("version").collect()]
    paths = [f"{root}/{v}/outcomes" for v in versions]
    return spark.read.schema(OUTCOME_SCHEMA).parquet(*paths)


def touch_playlists(playlists: DataFrame, touches: DataFrame) -> DataFrame:
    """Set ``updated_at`` of existing playlists to the latest ``at`` in ``touches(playlist_id, at)``."""
    latest = touches.groupBy("playlist_id").agg(F.max("at").alias("_at"))
    return playlists.join(latest, "playlist_id", "left").select(
        *[F.coalesce("_at", F.col(c)).alias(c) if c == "updated_at" else F.col(c) for c in playlists.columns]
    )


def resolve_keys(app_users: DataFrame, playlists: DataFrame, requests: DataFrame) -> DataFrame:
    """(seq, user_id, playlist_id) for requests naming a user and one of their playlists; null when unmatched."""
    users = app_users.select(F.col("username").alias("_u"), F.col("user_id").alias("_uid"))
    pls = playlists.select(F.col("user_id").alias("_owner"), F.col("name").alias("_n"), F.col("playlist_id").alias("_pid"))
    return (
        requests.join(users, F.col("username") == F.col("_u"), "left")
        .join(pls, (F.col("_uid") == F.col("_owner")) & (F.col("playlist_name") == F.col("_n")), "left")
        .select("seq", F.col("_uid").alias("user_id"), F.col("_pid").alias("playlist_id"))
    )


def repeated_requests(requests: DataFrame) -> DataFrame:
    """(seq, first_seq) for every request whose body equals an earlier request's (nulls equal)."""
    body = ["op", "user_id", "username", "email", "password_hash", "playlist_id", "playlist_name", "track_id", "genre"]
    # Grouping treats nulls as equal, as the body comparison requires.
    firsts = requests.groupBy(*body).agg(F.min("seq").alias("first_seq"))
    cond = None
    for c in body:
        term = F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}"))
        cond = term if cond is None else cond & term
    return (
        requests.alias("r")
        .join(firsts.alias("f"), cond)
        .where(F.col("r.seq") > F.col("f.first_seq"))
        .select(F.col("r.seq").alias("seq"), F.col("f.first_seq").alias("first_seq"))
    )


def late_requests(requests: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """(seq, op, lag_seconds) for requests received more than ``threshold_seconds`` after they were sent."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return (
        requests.withColumn("_lag_us", lag_us)
        .where(F.col("_lag_us") > F.lit(threshold_seconds * 1_000_000))
        .select("seq", "op", F.floor(F.col("_lag_us") / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))
    )


def outcome_report(outcomes: DataFrame) -> DataFrame:
    """(batch_no, op, status, n): how many requests of each day and op ended in each status."""
    return outcomes.groupBy("batch_no", "op", "status").agg(F.count(F.lit(1)).alias("n"))


def playlist_name_history(result: ChangeResult, requests: DataFrame) -> DataFrame:
    """Every name each playlist has had: (playlist_id, version, user_id, name, valid_from, valid_to).

    The times are the arrivals of the requests that gave and ended the name; null for a
    name from before the log and for one still in force.
    """
    in_order = Window.partitionBy("playlist_id").orderBy("from_seq")
    ends = Window.partitionBy("playlist_id")
    names = (
        result.playlist_names.withColumn("end", F.max("to_seq").over(ends))
        .withColumn("before", F.lag("name").over(in_order))
        # A rename to the current name starts no period.
        .where(F.col("before").isNull() | (F.col("before") != F.col("name")))
        .withColumn("to_seq", F.coalesce(F.lead("from_seq").over(in_order), "end"))
        .withColumn("version", F.row_number().over(in_order))
    )
    for bound, at in (("from_seq", "valid_from"), ("to_seq", "valid_to")):
        # Most bounds are no request; a key of their own spreads those rows over the join.
        is_request = (F.col(bound) > 0) & (F.col(bound) < FOREVER)
        times = requests.select(F.col("seq").alias("_seq"), F.col("received_at").alias(at))
        key = F.when(is_request, F.col(bound)).otherwise(-1 - F.col("playlist_id"))
        names = names.withColumn("_key", key).join(times, F.col("_key") == F.col("_seq"), "left").drop("_key", "_seq")
    return names.select("playlist_id", "version", "user_id", "name", "valid_from", "valid_to")


def crud_script(state: UserState, clock: dt.datetime) -> list[dict]:
    """The scripted demo change sequence, as a request log.

    Create ``demo_user``, create its playlist ``Weekend Queue``, add the best
    ``acoustic`` song to the lowest-id playlist of that name, rename it
    ``Weekend Favorites``, remove that song, delete the playlist, delete the user.
    """
    uid = state.last_user_id + 1
    pid = state.last_playlist_id + 1
    base = {c: None for c in ["user_id", "username", "email", "password_hash", "playlist_id", "playlist_name", "track_id", "genre"]}
    steps = [
        {"op": "create_user", "username": "demo_user", "email": "demo_user@example.com", "password_hash": "demo-hash"},
        {"op": "create_playlist", "user_id": uid, "playlist_name": "Weekend Queue"},
        {"op": "add_top_song", "playlist_name": "Weekend Queue", "genre": "acoustic"},
        {"op": "rename_playlist", "playlist_id": pid, "playlist_name": "Weekend Favorites"},
        {"op": "remove_top_song", "username": "demo_user", "playlist_name": "Weekend Favorites", "genre": "acoustic"},
        {"op": "delete_playlist", "playlist_id": pid},
        {"op": "delete_user", "user_id": uid},
    ]
    rows = []
    for i, step in enumerate(steps, start=1):
        row = dict(base)
        row.update(step)
        row.update({"seq": i, "batch_no": 1, "received_at": clock, "requested_at": clock})
        rows.append(row)
    return rows


def crud_round_trip(spark: SparkSession, state: UserState, clock: dt.datetime) -> tuple[DataFrame, ChangeResult]:
    """Run the scripted sequence as one unit; (table_name, rows_before, rows_after) and the result."""
    log = spark.createDataFrame(crud_script(state, clock), S.API_REQUESTS)
    # The script knows the ids that its own rows get.
    result = apply_requests(dataclasses.replace(state, known_playlist_id=FOREVER), log)
    before = {"app_users": state.app_users, "playlists": state.playlists, "playlist_songs": state.playlist_songs}
    after = {"app_users": result.app_users, "playlists": result.playlists, "playlist_songs": result.playlist_songs}
    parts = []
    for name in before:
        parts.append(
            before[name].agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(
                after[name].agg(F.count(F.lit(1)).alias("rows_after"))
            ).select(F.lit(name).alias("table_name"), "rows_before", "rows_after")
        )
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return report, result


def tables_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same multiset of rows."""
    cols = a.columns
    return a.exceptAll(b.select(*cols)).isEmpty() and b.select(*cols).exceptAll(a).isEmpty()
