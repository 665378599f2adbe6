-- Games of each feed and date, and those with both teams' lines, in all and before 04:00 on the next day.
{_parsed_reports},
halves AS (
  SELECT f.feed, n.game_date, n.team, least(n.team, n.opponent) || ' ' || greatest(n.team, n.opponent) AS game,
    MIN(f.landed_at) AS landed_at
  FROM nightly n JOIN report_files f USING (file_id)
  WHERE n.reject_reason IS NULL AND n.team <> n.opponent GROUP BY ALL
), by_game AS (
  SELECT feed, game_date, game, COUNT(*) = 2 AS both_halves,
    COUNT(*) FILTER (landed_at < game_date + INTERVAL 28 HOUR) = 2 AS in_time
  FROM halves GROUP BY ALL
)
SELECT feed, game_date, COUNT(*) AS games, COUNT(*) FILTER (both_halves) AS complete, COUNT(*) FILTER (in_time) AS on_time,
  COUNT(*) FILTER (NOT in_time) AS late, COUNT(*) FILTER (NOT in_time) > 0 AS hold
FROM by_game GROUP BY feed, game_date
