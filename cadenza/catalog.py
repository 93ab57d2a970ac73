"""The catalog: the eight tables of the music catalog as one immutable bundle.

Operators never change a table in place.  Each returns a new ``Catalog`` whose
DataFrames describe the tables after the change; ``cadenza.sources.store``
writes one to a new folder and publishes it only when it is complete.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cadenza import schema as S

TABLE_NAMES = list(S.CATALOG_TABLES)


@dataclass(frozen=True)
class Catalog:
    raw_tracks: DataFrame
    artists: DataFrame
    albums: DataFrame
    songs: DataFrame
    song_artists: DataFrame
    app_users: DataFrame
    playlists: DataFrame
    playlist_songs: DataFrame
    # Last identity value issued per table.  Kept apart from max(id) so that
    # deleting the newest row never lets its id be issued again.
    last_ids: dict[str, int] = field(default_factory=dict)
    # Folders that hold the tables read from a store; a changed table has none.
    folders: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in TABLE_NAMES}

    def replace(self, **changes) -> "Catalog":
        changes.setdefault("folders", {name: kept for name, kept in self.folders.items() if name not in changes})
        return dataclasses.replace(self, **changes)

    def last_id(self, table: str) -> int:
        return int(self.last_ids.get(table, 0))

    def with_last_id(self, table: str, value: int) -> "Catalog":
        ids = dict(self.last_ids)
        ids[table] = int(value)
        return self.replace(last_ids=ids)


def empty_catalog(spark: SparkSession) -> Catalog:
    """A catalog of the eight declared tables with no rows."""
    frames = {n: spark.createDataFrame([], s) for n, s in S.CATALOG_TABLES.items()}
    return Catalog(**frames, last_ids={t: 0 for t in S.ID_COLUMNS}, folders={name: () for name in TABLE_NAMES})
