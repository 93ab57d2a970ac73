"""The CSV feed reader: fidelity of text and numbers, and refusal of bad input."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from cadenza.sources.feed import FeedReadError, read_track_feed

HEADER = ",track_id,artists,album_name,track_name,popularity,duration_ms,explicit,danceability,energy,track_key,loudness,mode,speechiness,acousticness,instrumentalness,liveness,valence,tempo,time_signature,track_genre\n"


def _line(row=0, track="t1", artists="Ann;Bo", popularity="50", explicit="false", tempo="120.0", extra=""):
    fields = [str(row), track, artists, "Dawn", "Sun", popularity, "200001", explicit, "0.5", "0.5", "0", "-5.0",
              "1", "0.5", "0.5", "0.5", "0.5", "0.5", tempo, "4", "pop"]
    return ",".join(fields) + extra + "\n"


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="feed-csv-test-")
    with open(os.path.join(folder, "feed.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_reads_quotes_newlines_and_spaces(spark):
    rows = [
        _line(0, '"a,b"', '"Ann ""The"" Bo"'),
        _line(1, '" t2 "', '"multi\nline"'),
        _line(2, "t3", "Zoë;Beyoncé", tempo="NaN"),
        _line(3, '""', "", tempo="Infinity"),
    ]
    df = read_track_feed(spark, _write(HEADER + "".join(rows)))
    got = {r["source_row"]: r for r in df.collect()}
    assert got[0]["track_id"] == "a,b" and got[0]["artists"] == 'Ann "The" Bo'
    assert got[1]["track_id"] == " t2 " and got[1]["artists"] == "multi\nline"
    assert got[2]["artists"] == "Zoë;Beyoncé" and math.isnan(got[2]["tempo"])
    assert got[3]["track_id"] == "" and got[3]["artists"] is None and got[3]["tempo"] == float("inf")


@pytest.mark.parametrize("value,expected", [("t", True), ("yes", True), ("on", True), ("0", False), ("off", False)])
def test_boolean_spellings(spark, value, expected):
    df = read_track_feed(spark, _write(HEADER + _line(explicit=value)))
    assert df.collect()[0]["explicit"] is expected


def test_padded_integer_parses(spark):
    df = read_track_feed(spark, _write(HEADER + _line(popularity=" 1 ")))
    assert df.collect()[0]["popularity"] == 1


@pytest.mark.parametrize("popularity", ["abc", "1.5", "40000"])
def test_bad_values_fail_the_read(spark, popularity):
    with pytest.raises(FeedReadError):
        read_track_feed(spark, _write(HEADER + _line(0) + _line(1, popularity=popularity)))


@pytest.mark.parametrize("extra", [",x", None])
def test_wrong_field_count_fails_the_read(spark, extra):
    line = _line(1, extra=extra) if extra else ",".join(_line(1).rstrip("\n").split(",")[:20]) + "\n"
    with pytest.raises(FeedReadError):
        read_track_feed(spark, _write(HEADER + _line(0) + line))
