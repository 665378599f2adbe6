-- Effective field-goal percentage of every player line (two-point makes in the numerator).
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_date, player_id,
        CASE WHEN player_id = -1 THEN team ELSE '' END,
        CASE WHEN player_id = -1 THEN player_name ELSE '' END
      ORDER BY line_id) AS rn
    FROM box_scores) WHERE rn = 1
), short AS (
  SELECT game_date, team, opponent, phase, season, position, player_name, player_id,
    strftime(game_date, '%Y%m%d') || CAST(player_id AS VARCHAR)
      || CASE WHEN player_id = -1 THEN ':' || team || ':' || player_name ELSE '' END AS id,
    minutes_played AS mp, field_goals AS fg, field_goal_attempts AS fga,
    three_point_field_goals AS fg3, three_point_field_goal_attempts AS fg3a,
    free_throws AS ft, free_throw_attempts AS fta, offensive_rebounds AS orb,
    defensive_rebounds AS drb, assists AS ast, personal_fouls AS pf, steals AS stl,
    turnovers AS tov, blocks AS blk, points_scored AS pts,
    field_goals + three_point_field_goals AS made,
    field_goal_attempts + three_point_field_goal_attempts AS att
  FROM lines
)
SELECT id, game_date, team, player_name,
  COALESCE(round_even((fg + 0.5 * fg3) / NULLIF(att, 0) * 100, 0) / 100, 0.0) AS eff_fg_pct
FROM short
