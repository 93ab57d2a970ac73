"""Merged recordings, alerts about new songs and drift between deliveries, against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from cadenza import jobs
from cadenza.operators.integrity import check_references, check_unique
from cadenza.plans.drift import GENRE, ORDERED, delivery_drift
from cadenza.schema import FEED_SCHEMA


def credited_artists(cat):
    found = defaultdict(set)
    for row in cat.song_artists.collect():
        found[row.song_id].add(row.artist_id)
    return found


def plain_drift(old, new, ordered):
    a, b = ([("nan" if v != v else v) for v in side if v is not None] for side in (old, new))
    if not a or not b:
        return None
    a, b = ({v: n / len(side) for v, n in Counter(side).items()} for side in (a, b))
    if not ordered:
        return sum(abs(a.get(v, 0) - b.get(v, 0)) for v in a.keys() | b.keys()) / 2
    gap, most = 0.0, 0.0
    for v in sorted(a.keys() | b.keys(), key=lambda v: (v == "nan", 0 if v == "nan" else v)):
        gap += a.get(v, 0) - b.get(v, 0)
        most = max(most, abs(gap))
    return most


def test_drift_equals_a_plain_count(spark, small_dir):
    old, new = (spark.read.parquet(f"{small_dir}/{name}.parquet").select(FEED_SCHEMA.names) for name in ("track_feed", "track_feed_update"))
    # Made up for the test: lines with values that are no ordinary numbers, and a column without any value.
    odd = [{"tempo": t, "energy": e, GENRE: g} for t, e, g in
           [(math.nan, -0.0, " pop"), (math.inf, 0.0, "Pop"), (-math.inf, None, ""), (math.nan, math.nan, None)]]
    rows = spark.createDataFrame([tuple(line.get(n) for n in FEED_SCHEMA.names) for line in odd], FEED_SCHEMA)
    none = rows.limit(0)
    for one, other in ((old, new), (old.union(rows), new), (rows, old), (none, new), (none, none)):
        lines = one.collect(), other.collect()
        found = {r.column_name: tuple(r)[1:] for r in delivery_drift(one, other).collect()}
        assert len(found) == 16
        for name in [*ORDERED, GENRE]:
            values = [[r[name] for r in side] for side in lines]
            shares = [sum(v is None for v in side) / len(side) if side else None for side in values]
            for got, expected in zip(found[name], [*shares, plain_drift(*values, name != GENRE)]):
                assert (got is None and expected is None) or math.isclose(got, expected, abs_tol=1e-9), name


def test_jobs_return_a_row_for_every_song_and_column(spark, small_dir):
    assert jobs.merge_duplicate_recordings(spark, small_dir).count() == jobs.load_catalog(spark, small_dir).count()
    assert jobs.new_song_alerts(spark, small_dir).columns == ["user_id", "artist", "held", "new_songs", "track_id", "title"]
    assert jobs.delivery_drift(spark, small_dir).where("shift BETWEEN 0 AND 1").count() == 16
