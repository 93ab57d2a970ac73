"""Each job with an independent SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from cadenza import jobs
from cadenza.plans.reference_sql import BY_QUERY
from tests.compare import duck_rows, same_rows

# Queries whose order is part of the result.
ORDERED = {"browse_catalog", "genre_stats", "prolific_artists", "search_songs", "list_genres", "most_added_tracks"}


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_sql(spark, small_dir, name):
    got = getattr(jobs, name)(spark, small_dir).collect()
    want = duck_rows(BY_QUERY[name], small_dir)
    ok, why = same_rows(got, want, ordered=name in ORDERED)
    assert ok, why
