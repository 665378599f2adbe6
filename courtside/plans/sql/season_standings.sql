-- Regular-season standings with streaks and shared ranks.
{_player_metric_terms},
sides AS (
  SELECT game_date, team, opponent, SUM(coalesce(pts, 0)) AS pts,
    CAST(year(game_date) - CASE WHEN month(game_date) >= 10 THEN 0 ELSE 1 END AS INTEGER) AS season
  FROM short WHERE phase = 'regular' GROUP BY ALL
), results AS (
  SELECT a.season, a.team, a.game_date, a.opponent, a.pts - b.pts AS diff, sign(a.pts - b.pts) AS result,
    row_number() OVER (PARTITION BY a.season, a.team ORDER BY a.game_date DESC, a.opponent DESC) AS back
  FROM sides a JOIN sides b ON a.game_date = b.game_date AND a.team = b.opponent AND a.opponent = b.team AND a.team <> b.team
), last_games AS (SELECT season, team, result AS latest FROM results WHERE back = 1
), streaks AS (
  SELECT season, team, latest * (coalesce(MIN(back) FILTER (result <> latest), COUNT(*) + 1) - 1) AS streak
  FROM results JOIN last_games USING (season, team) GROUP BY season, team, latest
), leagues AS (
  SELECT CAST(year(game_date) - CASE WHEN month(game_date) >= 10 THEN 0 ELSE 1 END AS INTEGER) AS season, team,
    MIN(split_part(source_file, '/', 1)) AS league
  FROM box_scores GROUP BY ALL
), standings AS (
  SELECT season, team, COUNT(*) AS games, COUNT(*) FILTER (result = 1) AS wins, COUNT(*) FILTER (result = -1) AS losses,
    COUNT(*) FILTER (result = 0) AS ties, (wins + ties / 2) / games AS win_pct, CAST(SUM(diff) AS BIGINT) AS pts_diff
  FROM results GROUP BY season, team
)
SELECT season, league, team, CAST(rank() OVER (PARTITION BY season, league ORDER BY win_pct DESC, pts_diff DESC) AS INTEGER) AS rank,
  games, wins, losses, ties, win_pct, pts_diff, CAST(streak AS INTEGER) AS streak
FROM standings JOIN leagues USING (season, team) JOIN streaks USING (season, team)
