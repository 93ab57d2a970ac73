"""Physical plans stay inside the JVM and never funnel table-sized data through one task."""

from __future__ import annotations

import re

import pytest

from cadenza import jobs

CHECKED = [
    "load_catalog",
    "browse_catalog",
    "songs_by_artist",
    "album_tracks",
    "playlist_summary",
    "genre_stats",
    "prolific_artists",
    "search_songs",
    "playlist_tracks",
    "top_songs_per_genre",
    "playlist_overlap",
    "approx_track_reach",
    "artist_catalog_summary",
    "validate_catalog",
    "feed_listing_conflicts",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_python_udf_or_global_window(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A window with no partitioning columns moves every row into one task.
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), plan


def test_filters_reach_the_parquet_scan(spark, small_dir):
    plan = _plan(jobs.album_tracks(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(title,Greatest Hits\)", plan), plan
    plan = _plan(jobs.search_songs(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(genre,rock\)", plan), plan
