"""Cleaning the track feed into the staging table ``raw_tracks``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.rules import first_broken_rule, is_clean_line
from cadenza.functions.text import strip_spaces
from cadenza.schema import FEED_COLUMNS, FEED_TEXT_COLUMNS


def clean_tracks(feed: DataFrame) -> DataFrame:
    """Keep feed lines that pass all 21 column rules, with five text columns stripped.

    Only ASCII spaces are stripped; tabs, other white space, inner spaces and
    case stay.  NaN fails the 0..1 feature rules but passes ``tempo > 0``.
    Every other column is copied unchanged.
    """
    stripped = [
        strip_spaces(n).alias(n) if n in FEED_TEXT_COLUMNS else F.col(n)
        for n, _ in FEED_COLUMNS
    ]
    return feed.where(is_clean_line()).select(*stripped)


def quarantine_feed_rows(feed: DataFrame) -> DataFrame:
    """Every line cleaning drops, with the first rule (feed column) it breaks.

    Repeated lines are kept, so clean lines plus quarantined lines are all lines.
    """
    return (
        feed.select("source_row", "track_id", first_broken_rule().alias("reason"))
        .where(F.col("reason").isNotNull())
    )
