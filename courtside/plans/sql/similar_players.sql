-- The five players with the most similar per-minute production, by comparing all players of a season.
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_date, player_id ORDER BY line_id) AS rn
    FROM box_scores WHERE player_id <> -1) WHERE rn = 1
),
p AS (
  SELECT season, player_id, SUM(minutes_played) AS m, COALESCE(SUM(points_scored), 0) / m AS a, COALESCE(SUM(total_rebounds), 0) / m AS b,
    COALESCE(SUM(assists), 0) / m AS c, COALESCE(SUM(steals), 0) / m AS d, COALESCE(SUM(blocks), 0) / m AS e, COALESCE(SUM(turnovers), 0) / m AS f
  FROM lines WHERE phase = 'regular' GROUP BY season, player_id
  HAVING COUNT(*) FILTER (WHERE minutes_played > 0) >= 10 AND SUM(minutes_played) > 0
),
z AS (
  SELECT season, player_id,
    CASE WHEN MIN(a) OVER s < MAX(a) OVER s THEN (a - AVG(a) OVER s) / STDDEV_POP(a) OVER s ELSE 0 END AS a,
    CASE WHEN MIN(b) OVER s < MAX(b) OVER s THEN (b - AVG(b) OVER s) / STDDEV_POP(b) OVER s ELSE 0 END AS b,
    CASE WHEN MIN(c) OVER s < MAX(c) OVER s THEN (c - AVG(c) OVER s) / STDDEV_POP(c) OVER s ELSE 0 END AS c,
    CASE WHEN MIN(d) OVER s < MAX(d) OVER s THEN (d - AVG(d) OVER s) / STDDEV_POP(d) OVER s ELSE 0 END AS d,
    CASE WHEN MIN(e) OVER s < MAX(e) OVER s THEN (e - AVG(e) OVER s) / STDDEV_POP(e) OVER s ELSE 0 END AS e,
    CASE WHEN MIN(f) OVER s < MAX(f) OVER s THEN (f - AVG(f) OVER s) / STDDEV_POP(f) OVER s ELSE 0 END AS f
  FROM p WINDOW s AS (PARTITION BY season)
),
r AS (
  SELECT x.season, x.player_id, y.player_id AS other_id,
    sqrt((x.a - y.a) ** 2 + (x.b - y.b) ** 2 + (x.c - y.c) ** 2 + (x.d - y.d) ** 2 + (x.e - y.e) ** 2 + (x.f - y.f) ** 2) AS distance
  FROM z x JOIN z y ON x.season = y.season AND x.player_id <> y.player_id
)
SELECT season, player_id, CAST(rank AS INTEGER) AS rank, other_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY season, player_id ORDER BY distance, other_id) AS rank FROM r) WHERE rank <= 5
