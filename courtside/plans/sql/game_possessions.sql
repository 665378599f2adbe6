-- Mean of both sides' possession estimates per team-game.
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
t AS (
  SELECT game_date, team, opponent,
    CAST(COALESCE(SUM(made),0) AS BIGINT) AS fg, CAST(COALESCE(SUM(att),0) AS BIGINT) AS fga,
    CAST(COALESCE(SUM(fta),0) AS BIGINT) AS fta, CAST(COALESCE(SUM(orb),0) AS BIGINT) AS orb,
    CAST(COALESCE(SUM(drb),0) AS BIGINT) AS drb, CAST(COALESCE(SUM(tov),0) AS BIGINT) AS tov
  FROM short GROUP BY game_date, team, opponent
),
o AS (
  SELECT game_date, team, SUM(fg) AS fg, SUM(fga) AS fga, SUM(fta) AS fta, SUM(orb) AS orb,
    SUM(drb) AS drb, SUM(tov) AS tov
  FROM t GROUP BY game_date, team
)
SELECT t.game_date, t.team, t.opponent, 0.5 * (
  (t.fga + 0.4 * t.fta - 1.07 * (t.orb / NULLIF(t.orb + o.drb, 0)) * (t.fga - t.fg) + t.tov)
  + (o.fga + 0.4 * o.fta - 1.07 * (o.orb / NULLIF(o.orb + t.drb, 0)) * (o.fga - o.fg) + o.tov)) AS game_poss
FROM t JOIN o ON t.game_date = o.game_date AND t.opponent = o.team
