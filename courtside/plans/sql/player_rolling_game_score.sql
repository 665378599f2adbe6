-- Mean game score over each matched player's last ten lines of the season.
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
),
g AS (
  SELECT id, player_id, season, game_date,
    round_even((pts + 0.4 * made - 0.7 * att - 0.4 * (fta - ft) + 0.7 * orb + 0.3 * drb + stl
      + 0.7 * ast + 0.7 * blk - 0.4 * pf - tov) * 100, 0) / 100 AS game_score
  FROM short WHERE player_id <> -1
)
SELECT id, player_id, game_date,
  CAST(COUNT(*) OVER w AS INTEGER) AS n_games, AVG(game_score) OVER w AS rolling_mean
FROM g
WINDOW w AS (PARTITION BY player_id, season ORDER BY game_date, id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
