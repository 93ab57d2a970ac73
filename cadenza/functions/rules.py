"""Value rules of the track feed and of the stored songs, as Spark predicates.

The feed rules are listed in feed column order, which is also the order in
which a dropped line reports the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.functions.text import is_filled
from cadenza.schema import UNIT_FEATURES


def _unit(c: str) -> Column:
    # Spark orders NaN above every number, so NaN fails "<= 1"; the explicit
    # isnan keeps the intent readable.
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (col >= 0) & (col <= 1)


def _between(c: str, lo: int, hi: int) -> Column:
    col = F.col(c)
    return col.isNotNull() & (col >= lo) & (col <= hi)


def _positive(c: str) -> Column:
    # NaN and +inf count as positive, as in PostgreSQL.
    col = F.col(c)
    return col.isNotNull() & (col > 0)


def feed_rules() -> list[tuple[str, Column]]:
    """(column, predicate that a clean line satisfies), in feed column order."""
    rules: list[tuple[str, Column]] = [
        ("source_row", F.col("source_row").isNotNull()),
        ("track_id", is_filled("track_id")),
        ("artists", is_filled("artists")),
        ("album_name", is_filled("album_name")),
        ("track_name", is_filled("track_name")),
        ("popularity", _between("popularity", 0, 100)),
        ("duration_ms", _positive("duration_ms")),
        ("explicit", F.col("explicit").isNotNull()),
        ("danceability", _unit("danceability")),
        ("energy", _unit("energy")),
        ("track_key", _between("track_key", 0, 11)),
        ("loudness", F.col("loudness").isNotNull()),
        ("mode", F.col("mode").isNotNull() & F.col("mode").isin(0, 1)),
        ("speechiness", _unit("speechiness")),
        ("acousticness", _unit("acousticness")),
        ("instrumentalness", _unit("instrumentalness")),
        ("liveness", _unit("liveness")),
        ("valence", _unit("valence")),
        ("tempo", _positive("tempo")),
        ("time_signature", _between("time_signature", 1, 12)),
        ("track_genre", is_filled("track_genre")),
    ]
    return rules


def is_clean_line() -> Column:
    """True when a feed line passes all 21 rules."""
    pred = F.lit(True)
    for _, rule in feed_rules():
        pred = pred & rule
    return pred


def first_broken_rule() -> Column:
    """Name of the first column whose rule the line breaks, or null when clean."""
    expr = None
    for name, rule in feed_rules():
        expr = F.when(~rule, F.lit(name)) if expr is None else expr.when(~rule, F.lit(name))
    return expr


def song_rules() -> list[tuple[str, Column]]:
    """Value rules of the songs table; the same numeric rules as the feed."""
    names = {
        "popularity",
        "duration_ms",
        "track_key",
        "mode",
        "tempo",
        "time_signature",
        *UNIT_FEATURES,
    }
    return [(n, r) for n, r in feed_rules() if n in names]
