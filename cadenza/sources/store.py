"""Storing a catalog as Parquet tables and reading it back.

A catalog is written to a new version folder below a root.  Only after every
table (and the last-id table) is written does one record publish the version;
readers always open the newest published version, so they keep seeing the old
catalog until the new one is complete, and a write that stops half way is never
seen.  Nothing is modified in place.

A version lists the folders that hold each table.  A version that only adds rows
lists the folders of the one before it and one with the added rows.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schema as S
from cadenza.catalog import TABLE_NAMES, Catalog
from cadenza.sources.records import read_records, remove_own, write_record

_PUBLISHED = "published"
_LAST_IDS = "last_ids"

# Sort keys inside files, so Parquet min/max statistics let scans skip row
# groups on the common filters (songs by genre, memberships by playlist).
FILE_SORT = {
    "songs": ["genre", "popularity"],
    "playlist_songs": ["playlist_id"],
    "playlists": ["user_id"],
}


def _root(root: str) -> str:
    return root.rstrip("/")


def write_table(df: DataFrame, path: str, sort: list[str] | None = None) -> None:
    out = df.sortWithinPartitions(*sort) if sort else df
    out.write.mode("errorifexists").parquet(path)


def new_version() -> str:
    """A name for a new version; later names sort after earlier ones."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, version: str, folders: dict[str, tuple[str, ...]], last_ids: dict[str, int]) -> None:
    """Make a version whose tables are fully written visible to readers."""
    ids = [(t, int(v)) for t, v in sorted(last_ids.items())]
    spark.createDataFrame(ids, S.NEXT_IDS).coalesce(1).write.parquet(f"{_root(root)}/{version}/{_LAST_IDS}")
    at = dt.datetime.now(dt.timezone.utc).isoformat()
    record = {"version": version, "published_at": at, "folders": {name: list(parts) for name, parts in folders.items()}}
    write_record(spark, f"{_root(root)}/{_PUBLISHED}", version, record)


def write_catalog(cat: Catalog, root: str, tables: list[str] | None = None, base_version: str | None = None) -> str:
    """Write the catalog to a new version folder under ``root`` and publish it.

    ``tables`` limits which tables are written; the others are taken from
    ``base_version`` (a published version under the same root), so a change
    that only touches user tables does not rewrite the songs.  Returns the
    new version's name.  If the write fails, its folder is removed.
    """
    spark = cat.raw_tracks.sparkSession
    version = new_version()
    path = f"{_root(root)}/{version}"
    names = tables or TABLE_NAMES
    if base_version is None and set(names) != set(TABLE_NAMES):
        raise ValueError("not all tables are written and no base version is given")
    folders = {} if base_version is None else dict(read_catalog(spark, root, base_version).folders)
    try:
        for name in names:
            write_table(cat.table(name), f"{path}/{name}", FILE_SORT.get(name))
            folders[name] = (f"{path}/{name}",)
        publish(spark, root, version, folders, cat.last_ids)
    except BaseException:
        remove_own(spark, path)
        raise
    return version


def _published(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, f"{_root(root)}/{_PUBLISHED}", "version string, published_at string, folders map<string, array<string>>")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version under ``root``, or None when there is none."""
    return _published(spark, root).agg(F.max("version")).first()[0]


def read_catalog(spark: SparkSession, root: str, version: str | None = None) -> Catalog:
    """Read a published catalog with the declared schemas (newest version by default)."""
    version = version or latest_version(spark, root)
    record = version and _published(spark, root).where(F.col("version") == version).first()
    if not record:
        raise FileNotFoundError(f"no such catalog published under {root}")
    folders = {name: tuple(record["folders"].get(name, ())) for name in TABLE_NAMES}
    frames = {
        name: spark.read.schema(S.CATALOG_TABLES[name]).parquet(*parts) if parts else spark.createDataFrame([], S.CATALOG_TABLES[name])
        for name, parts in folders.items()
    }
    ids = spark.read.schema(S.NEXT_IDS).parquet(f"{_root(root)}/{version}/{_LAST_IDS}").collect()
    return Catalog(**frames, last_ids={r["table_name"]: r["last_id"] for r in ids}, folders=folders)
