-- Every player line with the stats derived from it.
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_date, player_id,
        CASE WHEN player_id = -1 THEN team ELSE '' END,
        CASE WHEN player_id = -1 THEN player_name ELSE '' END
      ORDER BY line_id) AS rn
    FROM box_scores) WHERE rn = 1
)
SELECT strftime(game_date, '%Y%m%d') || CAST(player_id AS VARCHAR)
    || CASE WHEN player_id = -1 THEN ':' || team || ':' || player_name ELSE '' END AS id,
  game_date, team, opponent, player_name, player_id, phase, minutes_played, points_scored, total_rebounds, assists,
  round_even(field_goals / NULLIF(field_goal_attempts, 0) * 100, 0) / 100 AS fg_pct,
  round_even(three_point_field_goals / NULLIF(three_point_field_goal_attempts, 0) * 100, 0) / 100 AS three_pct,
  round_even(free_throws / NULLIF(free_throw_attempts, 0) * 100, 0) / 100 AS ft_pct,
  round_even(assists / NULLIF(turnovers, 0) * 100, 0) / 100 AS ast_to,
  CAST(NULLIF(
    (CASE WHEN assists >= 10 THEN 1 ELSE 0 END) + (CASE WHEN blocks >= 10 THEN 1 ELSE 0 END)
    + (CASE WHEN points_scored >= 10 THEN 1 ELSE 0 END) + (CASE WHEN total_rebounds >= 10 THEN 1 ELSE 0 END)
    + (CASE WHEN steals >= 10 THEN 1 ELSE 0 END), 0) AS INTEGER) AS dbl_trpl_double
FROM lines
