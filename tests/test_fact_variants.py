"""The lake, warehouse and row facts equal their SQL statements apart from free play ids."""

import pytest

from starloom.jobs import music
from tests.reference import compare

PLAYS = """
p AS (SELECT *, CASE WHEN regexp_replace(userId, '\\s', '', 'g') <> '' THEN TRY_CAST(userId AS INTEGER) END AS uid
      FROM listen_log WHERE page = 'NextSong')
"""

LAKE_SQL = "WITH " + PLAYS + """
SELECT NULL AS songplay_id, epoch_ms(p.ts) AS start_time, p.uid AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM p JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist
"""

WAREHOUSE_SQL = "WITH " + PLAYS + """
SELECT NULL AS songplay_id, * FROM (
  SELECT DISTINCT epoch_ms((p.ts // 1000) * 1000) AS start_time, p.uid AS user_id, p.level, s.song_id, s.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM p JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist)
"""

ROW_SQL = "WITH " + PLAYS + """,
k AS (SELECT title, artist_name, CAST(duration AS DECIMAL(18,5)) AS d, song_id, min(artist_id) AS artist_id
      FROM song_records GROUP BY 1, 2, 3, 4),
l AS (SELECT title, artist_name, d, arg_min(song_id, song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
      FROM k GROUP BY 1, 2, 3)
SELECT NULL AS songplay_id, epoch_ms(p.ts) AS start_time, p.uid AS user_id, p.level, l.song_id, l.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p JOIN l ON l.title = p.song AND l.artist_name = p.artist AND l.d = CAST(p.length AS DECIMAL(18,5))
"""


@pytest.mark.parametrize("tables", ["sf01", "odd"])
@pytest.mark.parametrize(
    "job,sql", [(music.lake_star_load, LAKE_SQL), (music.warehouse_star_load, WAREHOUSE_SQL), (music.row_star_load, ROW_SQL)]
)
def test_fact_matches_sql_apart_from_ids(spark, request, tables, job, sql):
    d = request.getfixturevalue(tables)
    fact = job(spark, d)
    assert compare(fact, sql, d, ignore=("songplay_id",)) == []
    assert fact.select("songplay_id").distinct().count() == fact.count()
