"""Independent SQL statements of what the load and the reports compute.

They are written for DuckDB over the input tables registered as views under
their own names (``track_feed``, ``app_users``, ``playlists``,
``playlist_songs``, ``api_requests``), and state each result directly with
window functions, without the staged, distributed steps of the Spark jobs.
The tests run both and compare.
"""

from __future__ import annotations

# The 21 feed rules a clean line passes.
CLEAN_LINE_CONDITION_SQL = r"""
    source_row IS NOT NULL
      AND trim(track_id, ' ') <> '' AND trim(artists, ' ') <> '' AND trim(album_name, ' ') <> ''
      AND trim(track_name, ' ') <> ''
      AND popularity BETWEEN 0 AND 100 AND duration_ms > 0
      AND explicit IS NOT NULL AND loudness IS NOT NULL
      AND NOT isnan(danceability) AND danceability BETWEEN 0 AND 1
      AND NOT isnan(energy) AND energy BETWEEN 0 AND 1
      AND track_key BETWEEN 0 AND 11
      AND mode IN (0, 1)
      AND NOT isnan(speechiness) AND speechiness BETWEEN 0 AND 1
      AND NOT isnan(acousticness) AND acousticness BETWEEN 0 AND 1
      AND NOT isnan(instrumentalness) AND instrumentalness BETWEEN 0 AND 1
      AND NOT isnan(liveness) AND liveness BETWEEN 0 AND 1
      AND NOT isnan(valence) AND valence BETWEEN 0 AND 1
      AND (isnan(tempo) OR tempo > 0)
      AND time_signature BETWEEN 1 AND 12
      AND trim(track_genre, ' ') <> ''
"""

# Shared steps: clean lines, artist tokens, artists, songs and credits.
CATALOG_STEPS_SQL = r"""
WITH clean AS (
    SELECT source_row,
           trim(track_id, ' ') AS track_id,
           trim(artists, ' ') AS artists,
           trim(album_name, ' ') AS album_name,
           trim(track_name, ' ') AS track_name,
           popularity, duration_ms, explicit, danceability, energy, track_key, loudness, mode,
           speechiness, acousticness, instrumentalness, liveness, valence, tempo, time_signature,
           trim(track_genre, ' ') AS track_genre
    FROM track_feed
    WHERE {clean}
),
tokens AS (
    SELECT c.track_id, c.source_row, r.p AS position,
           trim(string_split(c.artists, ';')[r.p], ' ') AS artist
    FROM clean c, range(1, len(string_split(c.artists, ';')) + 1) AS r(p)
),
artist_rows AS (
    SELECT name, row_number() OVER (ORDER BY name) AS artist_id
    FROM (SELECT DISTINCT artist AS name FROM tokens WHERE artist <> '')
),
winners AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, trim(split_part(artists, ';', 1), ' ') AS primary_artist,
               row_number() OVER (PARTITION BY track_id ORDER BY source_row) AS rn
        FROM clean
        WHERE trim(split_part(artists, ';', 1), ' ') <> ''
    ) WHERE rn = 1
),
song_rows AS (
    SELECT row_number() OVER (ORDER BY track_id) AS song_id, *,
           CAST(CAST(duration_ms AS DECIMAL(13, 0)) / 1000 AS DECIMAL(10, 3)) AS duration_seconds
    FROM winners
),
credit_rows AS (
    SELECT track_id, artist, CAST(position AS SMALLINT) AS billing_order FROM (
        SELECT t.*, row_number() OVER (PARTITION BY t.track_id, t.artist ORDER BY t.source_row, t.position) AS rn
        FROM tokens t JOIN song_rows s USING (track_id)
        WHERE t.artist <> ''
    ) WHERE rn = 1
),
credit_text AS (
    SELECT track_id, string_agg(artist, ', ' ORDER BY billing_order, artist) AS artists
    FROM credit_rows GROUP BY track_id
)
""".replace("{clean}", CLEAN_LINE_CONDITION_SQL.strip())

LOADED_SONGS_SQL = CATALOG_STEPS_SQL + r"""
SELECT s.track_id, s.track_name AS title, s.album_name AS album, s.primary_artist, s.track_genre AS genre,
       s.popularity, s.duration_seconds,
       CAST((SELECT count(*) FROM credit_rows c WHERE c.track_id = s.track_id) AS INTEGER) AS credit_count
FROM song_rows s
"""

ARTIST_IDS_SQL = CATALOG_STEPS_SQL + r"""
SELECT CAST(artist_id AS BIGINT) AS artist_id, name, CAST(NULL AS VARCHAR) AS country FROM artist_rows
"""

SONG_WINNERS_SQL = CATALOG_STEPS_SQL + r"""
SELECT CAST(song_id AS BIGINT) AS song_id, track_id, source_row, track_name AS title, album_name AS album_title,
       primary_artist, popularity, duration_ms, duration_seconds, energy, track_genre AS genre
FROM song_rows
"""

SONG_CREDITS_SQL = CATALOG_STEPS_SQL + r"""
SELECT track_id, artist, billing_order FROM credit_rows
"""

TOP_CREDITED_SONGS_SQL = CATALOG_STEPS_SQL + r"""
SELECT s.track_id, s.track_name, ct.artists, s.album_name, s.track_genre AS genre, s.popularity, s.duration_seconds
FROM song_rows s JOIN credit_text ct USING (track_id)
ORDER BY s.popularity DESC, s.track_name, s.track_id
LIMIT 25
"""

GENRE_POPULARITY_SQL = CATALOG_STEPS_SQL + r"""
SELECT genre, song_count,
       CAST(CAST((200 * total + song_count) // (2 * song_count) AS BIGINT) / 100.0 AS DECIMAL(5, 2)) AS average_popularity
FROM (SELECT track_genre AS genre, count(*) AS song_count, sum(popularity) AS total FROM song_rows GROUP BY 1)
ORDER BY song_count DESC, average_popularity DESC, genre
LIMIT 15
"""

MOST_CREDITED_ARTISTS_SQL = CATALOG_STEPS_SQL + r"""
SELECT artist AS artist_name, count(*) AS track_count
FROM credit_rows GROUP BY artist
ORDER BY track_count DESC, artist_name
LIMIT 20
"""

ARTIST_PATTERN_SONGS_SQL = CATALOG_STEPS_SQL + r"""
SELECT c.artist AS artist_name, s.album_name, s.track_name, s.track_id, s.track_genre AS genre, s.popularity
FROM credit_rows c JOIN song_rows s USING (track_id)
WHERE c.artist ILIKE '%lumen%'
"""

ALBUM_TITLE_SONGS_SQL = CATALOG_STEPS_SQL + r"""
SELECT album_name, track_name, track_id, duration_seconds, explicit, track_genre AS genre
FROM song_rows WHERE album_name = 'Greatest Hits'
"""

PLAYLIST_SONG_COUNTS_SQL = CATALOG_STEPS_SQL + r"""
SELECT p.playlist_id, p.name AS playlist_name, u.username AS owner, p.created_date,
       (SELECT count(*) FROM playlist_songs m JOIN song_rows s USING (track_id)
        WHERE m.playlist_id = p.playlist_id) AS song_count
FROM playlists p JOIN app_users u USING (user_id)
"""

GENRE_TITLE_ARTIST_SEARCH_SQL = CATALOG_STEPS_SQL + r"""
, pairs AS (
    SELECT s.track_id, s.track_name AS title, s.track_genre AS genre, s.popularity, s.duration_ms, s.explicit,
           s.danceability, s.energy, s.valence, s.tempo, s.album_name AS album, c.artist, c.billing_order
    FROM song_rows s LEFT JOIN credit_rows c USING (track_id)
    WHERE s.track_genre = 'rock' AND (s.track_name ILIKE '%glass%' OR c.artist ILIKE '%glass%')
)
SELECT track_id, title, genre, popularity, duration_ms, explicit, danceability, energy, valence, tempo, album,
       string_agg(artist, ', ' ORDER BY billing_order, artist) AS artists
FROM pairs
GROUP BY ALL
ORDER BY popularity DESC, track_id
LIMIT 20 OFFSET 0
"""

DISTINCT_GENRES_SQL = CATALOG_STEPS_SQL + r"""
SELECT DISTINCT track_genre AS genre FROM song_rows ORDER BY genre
"""

USERS_WITHOUT_HASH_SQL = r"""
SELECT user_id, username, email, created_at FROM app_users ORDER BY username
"""

FIRST_OWNER_PLAYLISTS_SQL = CATALOG_STEPS_SQL + r"""
SELECT p.playlist_id, p.name, p.created_date, p.updated_at,
       CAST((SELECT count(*) FROM playlist_songs m JOIN song_rows s USING (track_id)
             WHERE m.playlist_id = p.playlist_id) AS INTEGER) AS song_count
FROM playlists p
WHERE p.user_id = (SELECT min(user_id) FROM playlists)
"""

FULLEST_PLAYLIST_TRACKS_SQL = CATALOG_STEPS_SQL + r"""
, target AS (
    SELECT playlist_id FROM playlist_songs GROUP BY playlist_id ORDER BY count(*) DESC, playlist_id LIMIT 1
)
SELECT s.track_id, s.track_name AS title, s.track_genre AS genre, s.popularity, s.duration_ms, s.explicit, s.energy,
       s.danceability, s.album_name AS album, ct.artists, m.date_added
FROM playlist_songs m JOIN target USING (playlist_id) JOIN song_rows s USING (track_id)
LEFT JOIN credit_text ct USING (track_id)
"""

DROPPED_LINES_SQL = r"""
SELECT source_row, track_id,
       CASE
         WHEN source_row IS NULL THEN 'source_row'
         WHEN coalesce(trim(track_id, ' '), '') = '' THEN 'track_id'
         WHEN coalesce(trim(artists, ' '), '') = '' THEN 'artists'
         WHEN coalesce(trim(album_name, ' '), '') = '' THEN 'album_name'
         WHEN coalesce(trim(track_name, ' '), '') = '' THEN 'track_name'
         WHEN popularity IS NULL OR popularity NOT BETWEEN 0 AND 100 THEN 'popularity'
         WHEN duration_ms IS NULL OR duration_ms <= 0 THEN 'duration_ms'
         WHEN explicit IS NULL THEN 'explicit'
         WHEN danceability IS NULL OR isnan(danceability) OR danceability NOT BETWEEN 0 AND 1 THEN 'danceability'
         WHEN energy IS NULL OR isnan(energy) OR energy NOT BETWEEN 0 AND 1 THEN 'energy'
         WHEN track_key IS NULL OR track_key NOT BETWEEN 0 AND 11 THEN 'track_key'
         WHEN loudness IS NULL THEN 'loudness'
         WHEN mode IS NULL OR mode NOT IN (0, 1) THEN 'mode'
         WHEN speechiness IS NULL OR isnan(speechiness) OR speechiness NOT BETWEEN 0 AND 1 THEN 'speechiness'
         WHEN acousticness IS NULL OR isnan(acousticness) OR acousticness NOT BETWEEN 0 AND 1 THEN 'acousticness'
         WHEN instrumentalness IS NULL OR isnan(instrumentalness) OR instrumentalness NOT BETWEEN 0 AND 1
           THEN 'instrumentalness'
         WHEN liveness IS NULL OR isnan(liveness) OR liveness NOT BETWEEN 0 AND 1 THEN 'liveness'
         WHEN valence IS NULL OR isnan(valence) OR valence NOT BETWEEN 0 AND 1 THEN 'valence'
         WHEN tempo IS NULL OR (NOT isnan(tempo) AND tempo <= 0) THEN 'tempo'
         WHEN time_signature IS NULL OR time_signature NOT BETWEEN 1 AND 12 THEN 'time_signature'
         WHEN coalesce(trim(track_genre, ' '), '') = '' THEN 'track_genre'
       END AS reason
FROM track_feed
WHERE reason IS NOT NULL
"""

CLEAN_LINE_DURATIONS_SQL = CATALOG_STEPS_SQL + r"""
SELECT source_row, CAST(CAST(duration_ms AS DECIMAL(13, 0)) / 1000 AS DECIMAL(10, 3)) AS duration_seconds FROM clean
"""

TRACK_ID_RANKS_SQL = CATALOG_STEPS_SQL + r"""
SELECT track_id, row_number() OVER (ORDER BY track_id) AS id FROM (SELECT DISTINCT track_id FROM clean)
"""

GENRE_FEATURE_MEANS_SQL = CATALOG_STEPS_SQL + r"""
SELECT track_genre AS genre, count(*) AS songs, avg(danceability) AS danceability, avg(energy) AS energy,
       avg(valence) AS valence, avg(tempo) AS tempo
FROM song_rows GROUP BY 1
"""

SHARED_SONG_PAIRS_SQL = CATALOG_STEPS_SQL + r"""
, m AS (SELECT DISTINCT playlist_id, track_id FROM playlist_songs JOIN song_rows USING (track_id))
SELECT x.playlist_id AS a, y.playlist_id AS b, count(*) AS shared
FROM m x JOIN m y ON x.track_id = y.track_id AND x.playlist_id < y.playlist_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""

MONTHLY_SIGN_UPS_SQL = r"""
SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, count(*) AS users,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM playlists)) AS with_playlists
FROM app_users GROUP BY 1
"""

REPEATED_LISTINGS_SQL = CATALOG_STEPS_SQL + r"""
SELECT track_id, count(*) AS listings, count(DISTINCT track_genre) AS genres, min(popularity) AS min_popularity,
       max(popularity) AS max_popularity,
       min(source_row) FILTER (WHERE trim(split_part(artists, ';', 1), ' ') <> '') AS winner_source_row
FROM clean GROUP BY track_id HAVING count(*) >= 2
"""

UNMATCHED_MEMBERSHIPS_SQL = CATALOG_STEPS_SQL + r"""
, seen AS (
    SELECT trim(track_id, ' ') AS track_id, bool_or(coalesce({clean}, false)) AS any_clean
    FROM track_feed WHERE track_id IS NOT NULL GROUP BY 1
)
SELECT m.playlist_id, m.track_id,
       CASE WHEN s.track_id IS NULL THEN 'unknown_track' WHEN NOT s.any_clean THEN 'rejected_lines'
            ELSE 'no_first_artist' END AS reason
FROM playlist_songs m LEFT JOIN seen s USING (track_id)
WHERE m.track_id NOT IN (SELECT track_id FROM song_rows)
""".replace("{clean}", "(" + CLEAN_LINE_CONDITION_SQL.strip() + ")")

SONGLESS_ALBUMS_SQL = CATALOG_STEPS_SQL + r"""
SELECT DISTINCT trim(album_name, ' ') AS title, trim(split_part(artists, ';', 1), ' ') AS primary_artist
FROM clean WHERE trim(split_part(artists, ';', 1), ' ') <> ''
EXCEPT
SELECT album_name, primary_artist FROM song_rows
"""

ARTIST_SUMMARY_SQL = CATALOG_STEPS_SQL + r"""
, albums AS (
    SELECT DISTINCT album_name AS title, trim(split_part(artists, ';', 1), ' ') AS primary_artist
    FROM clean WHERE trim(split_part(artists, ';', 1), ' ') <> ''
)
SELECT a.name,
       (SELECT count(*) FROM albums WHERE primary_artist = a.name) AS albums,
       count(c.track_id) AS songs,
       count(c.track_id) FILTER (WHERE c.billing_order = 1) AS first_billed,
       CASE WHEN count(c.track_id) = 0 THEN NULL ELSE CAST(CAST((200 * sum(s.popularity) + count(c.track_id))
            // (2 * count(c.track_id)) AS BIGINT) / 100.0 AS DECIMAL(5, 2)) END AS mean_popularity
FROM artist_rows a LEFT JOIN credit_rows c ON c.artist = a.name LEFT JOIN song_rows s USING (track_id)
GROUP BY a.name
"""

USER_ACTIVITY_SQL = CATALOG_STEPS_SQL + r"""
, mem AS (SELECT p.user_id, m.track_id FROM playlist_songs m JOIN song_rows s USING (track_id)
          JOIN playlists p USING (playlist_id))
SELECT u.user_id, u.username,
       (SELECT count(*) FROM playlists p WHERE p.user_id = u.user_id) AS playlists,
       (SELECT count(*) FROM mem WHERE mem.user_id = u.user_id) AS memberships,
       (SELECT count(DISTINCT track_id) FROM mem WHERE mem.user_id = u.user_id) AS distinct_songs,
       (SELECT max(updated_at) FROM playlists p WHERE p.user_id = u.user_id) AS last_update
FROM app_users u
"""

PLAYLIST_GENRE_MIX_SQL = CATALOG_STEPS_SQL + r"""
SELECT m.playlist_id, s.track_genre AS genre, count(*) AS songs
FROM playlist_songs m JOIN song_rows s USING (track_id) GROUP BY 1, 2
"""

PLAYLIST_PLAYING_TIME_SQL = CATALOG_STEPS_SQL + r"""
SELECT p.playlist_id, count(s.track_id) AS songs,
       CAST(coalesce(sum(s.duration_seconds), 0) AS DECIMAL(20, 3)) AS total_seconds,
       count(s.track_id) FILTER (WHERE s.explicit) AS explicit_songs
FROM playlists p LEFT JOIN playlist_songs m USING (playlist_id) LEFT JOIN song_rows s USING (track_id)
GROUP BY p.playlist_id
"""

GENRE_TOP_TEN_SQL = CATALOG_STEPS_SQL + r"""
SELECT genre, rank, track_id, popularity FROM (
    SELECT track_genre AS genre, CAST(row_number() OVER (PARTITION BY track_genre ORDER BY popularity DESC, track_id)
           AS INTEGER) AS rank, track_id, popularity
    FROM song_rows
) WHERE rank <= 10
"""

MOST_HELD_SONGS_SQL = CATALOG_STEPS_SQL + r"""
SELECT s.track_id, s.track_name AS title, count(*) AS playlists
FROM playlist_songs m JOIN song_rows s USING (track_id)
GROUP BY 1, 2 ORDER BY playlists DESC, track_id LIMIT 50
"""

LATE_ARRIVALS_SQL = r"""
SELECT seq, op, CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM api_requests WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000
"""

RESENT_BODIES_SQL = r"""
SELECT seq, first_seq FROM (
    SELECT seq, min(seq) OVER (PARTITION BY op, user_id, username, email, password_hash, playlist_id, playlist_name,
                                             track_id, genre) AS first_seq
    FROM api_requests
) WHERE seq > first_seq
"""

LOAD_BLOCKERS_SQL = CATALOG_STEPS_SQL + r"""
SELECT 'duplicate_source_row' AS rule, source_row FROM clean GROUP BY source_row HAVING count(*) > 1
UNION ALL
SELECT 'genre_too_long', source_row FROM winners WHERE length(track_genre) > 100
UNION ALL
SELECT 'track_id_too_long', source_row FROM clean WHERE length(track_id) > 64
"""

STAGED_LINES_SQL = CATALOG_STEPS_SQL + r"""
SELECT * FROM clean
"""

WEEKLY_CHART_SQL = CATALOG_STEPS_SQL + r"""
, added AS (
    SELECT CAST(date_trunc('week', m.date_added) AS DATE) AS week, s.track_id, s.track_name AS title, s.popularity,
           count(*) AS additions
    FROM playlist_songs m JOIN song_rows s USING (track_id) WHERE m.date_added IS NOT NULL GROUP BY ALL
),
chart AS (
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY additions DESC, popularity DESC, track_id) AS place
    FROM added QUALIFY place <= 25
)
SELECT c.week, CAST(c.place AS INTEGER) AS rank, c.track_id, c.title, c.additions,
       (SELECT CAST(max(p.place) AS INTEGER) FROM chart p WHERE p.track_id = c.track_id AND p.week = c.week - 7) AS previous_rank,
       (SELECT CAST(count(*) AS INTEGER) FROM chart p WHERE p.track_id = c.track_id AND p.week <= c.week) AS weeks_on_chart
FROM chart c
"""

USER_YEARS_SQL = CATALOG_STEPS_SQL + r"""
, added AS (
    SELECT DISTINCT p.user_id, CAST(year(m.date_added) AS INTEGER) AS year, s.track_id, s.track_genre, s.duration_seconds
    FROM playlist_songs m JOIN playlists p USING (playlist_id) JOIN song_rows s USING (track_id)
    WHERE m.date_added IS NOT NULL AND p.user_id IS NOT NULL
),
billed AS (SELECT user_id, year, artist, count(*) AS n FROM added JOIN credit_rows USING (track_id) GROUP BY ALL),
genres AS (SELECT user_id, year, track_genre, count(*) AS n FROM added GROUP BY ALL)
SELECT user_id, year, count(*) AS songs, CAST(sum(duration_seconds) AS DECIMAL(20, 3)) AS duration_seconds,
       (SELECT count(*) FROM billed b WHERE b.user_id = a.user_id AND b.year = a.year) AS artists,
       (SELECT first(artist ORDER BY n DESC, artist) FROM billed b WHERE b.user_id = a.user_id AND b.year = a.year) AS top_artist,
       (SELECT first(track_genre ORDER BY n DESC, track_genre) FROM genres g WHERE g.user_id = a.user_id AND g.year = a.year) AS top_genre
FROM added a GROUP BY user_id, year
"""

ARTIST_WITHDRAWAL_SQL = CATALOG_STEPS_SQL + r"""
SELECT p.playlist_id, p.user_id, count(g.track_id) AS removed, count(*) - count(g.track_id) AS remaining
FROM playlists p JOIN playlist_songs m USING (playlist_id)
LEFT JOIN (SELECT track_id FROM credit_rows WHERE artist = 'Lumen Parade') g ON g.track_id = m.track_id
GROUP BY 1, 2 HAVING count(g.track_id) > 0
"""

SONG_COMPANIONS_SQL = CATALOG_STEPS_SQL + r"""
, held AS (SELECT DISTINCT playlist_id, track_id FROM playlist_songs JOIN song_rows USING (track_id)),
sizes AS (SELECT track_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (
    SELECT a.track_id, b.track_id AS companion, count(*) AS together
    FROM held a JOIN held b ON a.playlist_id = b.playlist_id AND a.track_id <> b.track_id GROUP BY 1, 2
),
scored AS (
    SELECT p.*, p.together / (x.n + y.n - p.together) AS score
    FROM pairs p JOIN sizes x ON x.track_id = p.track_id JOIN sizes y ON y.track_id = p.companion
)
SELECT track_id, CAST(row_number() OVER (PARTITION BY track_id ORDER BY score DESC, companion) AS INTEGER) AS rank,
       companion, together, score
FROM scored QUALIFY rank <= 10
"""

# Every statement above, by the query it states.
BY_QUERY = {
    "load_catalog": LOADED_SONGS_SQL,
    "extract_artists": ARTIST_IDS_SQL,
    "dedupe_songs": SONG_WINNERS_SQL,
    "link_song_artists": SONG_CREDITS_SQL,
    "browse_catalog": TOP_CREDITED_SONGS_SQL,
    "genre_stats": GENRE_POPULARITY_SQL,
    "prolific_artists": MOST_CREDITED_ARTISTS_SQL,
    "songs_by_artist": ARTIST_PATTERN_SONGS_SQL,
    "album_tracks": ALBUM_TITLE_SONGS_SQL,
    "playlist_summary": PLAYLIST_SONG_COUNTS_SQL,
    "search_songs": GENRE_TITLE_ARTIST_SEARCH_SQL,
    "list_genres": DISTINCT_GENRES_SQL,
    "list_users": USERS_WITHOUT_HASH_SQL,
    "user_playlists": FIRST_OWNER_PLAYLISTS_SQL,
    "playlist_tracks": FULLEST_PLAYLIST_TRACKS_SQL,
    "quarantine_feed_rows": DROPPED_LINES_SQL,
    "derive_duration": CLEAN_LINE_DURATIONS_SQL,
    "assign_ids": TRACK_ID_RANKS_SQL,
    "genre_feature_profile": GENRE_FEATURE_MEANS_SQL,
    "playlist_overlap": SHARED_SONG_PAIRS_SQL,
    "user_sign_up_cohorts": MONTHLY_SIGN_UPS_SQL,
    "feed_listing_conflicts": REPEATED_LISTINGS_SQL,
    "orphan_memberships": UNMATCHED_MEMBERSHIPS_SQL,
    "albums_without_songs": SONGLESS_ALBUMS_SQL,
    "artist_catalog_summary": ARTIST_SUMMARY_SQL,
    "user_activity_summary": USER_ACTIVITY_SQL,
    "playlist_genre_profile": PLAYLIST_GENRE_MIX_SQL,
    "playlist_durations": PLAYLIST_PLAYING_TIME_SQL,
    "top_songs_per_genre": GENRE_TOP_TEN_SQL,
    "most_added_tracks": MOST_HELD_SONGS_SQL,
    "late_requests": LATE_ARRIVALS_SQL,
    "repeated_requests": RESENT_BODIES_SQL,
    "check_feed_load_errors": LOAD_BLOCKERS_SQL,
    "clean_tracks": STAGED_LINES_SQL,
    "weekly_song_chart": WEEKLY_CHART_SQL,
    "user_year_in_review": USER_YEARS_SQL,
    "withdraw_artist": ARTIST_WITHDRAWAL_SQL,
    "songs_added_together": SONG_COMPANIONS_SQL,
}
