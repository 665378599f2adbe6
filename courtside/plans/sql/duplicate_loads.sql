-- Line keys loaded more than once, with the number of distinct stat versions.
WITH k AS (
  SELECT *, CASE WHEN player_id = -1 THEN team ELSE '' END AS k_team,
    CASE WHEN player_id = -1 THEN player_name ELSE '' END AS k_name
  FROM box_scores
)
SELECT game_date, player_id, arg_min(team, line_id) AS team, arg_min(player_name, line_id) AS player_name,
  COUNT(*) AS n_rows, MIN(line_id) AS first_line_id, MAX(line_id) AS last_line_id,
  COUNT(DISTINCT struct_pack(games_played, minutes_played, field_goals, field_goal_attempts,
    three_point_field_goals, three_point_field_goal_attempts, free_throws, free_throw_attempts,
    offensive_rebounds, defensive_rebounds, total_rebounds, assists, personal_fouls,
    disqualifications, steals, turnovers, blocks, points_scored)) AS n_versions,
  COUNT(DISTINCT struct_pack(games_played, minutes_played, field_goals, field_goal_attempts,
    three_point_field_goals, three_point_field_goal_attempts, free_throws, free_throw_attempts,
    offensive_rebounds, defensive_rebounds, total_rebounds, assists, personal_fouls,
    disqualifications, steals, turnovers, blocks, points_scored)) > 1 AS corrected
FROM k GROUP BY game_date, player_id, k_team, k_name HAVING COUNT(*) >= 2
