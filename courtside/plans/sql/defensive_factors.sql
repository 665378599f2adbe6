-- Opponent rebound and shooting rates, forced-miss weight, defensive possessions (brackets as stored).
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
), tt AS (
  SELECT game_date, team, opponent, phase,
    CAST(COALESCE(SUM(mp),0) AS BIGINT) AS mp, CAST(COALESCE(SUM(made),0) AS BIGINT) AS made,
    CAST(COALESCE(SUM(att),0) AS BIGINT) AS att, CAST(COALESCE(SUM(fg3),0) AS BIGINT) AS fg3,
    CAST(COALESCE(SUM(ft),0) AS BIGINT) AS ft, CAST(COALESCE(SUM(fta),0) AS BIGINT) AS fta,
    CAST(COALESCE(SUM(orb),0) AS BIGINT) AS orb, CAST(COALESCE(SUM(drb),0) AS BIGINT) AS drb,
    CAST(COALESCE(SUM(ast),0) AS BIGINT) AS ast, CAST(COALESCE(SUM(pf),0) AS BIGINT) AS pf,
    CAST(COALESCE(SUM(stl),0) AS BIGINT) AS stl, CAST(COALESCE(SUM(tov),0) AS BIGINT) AS tov,
    CAST(COALESCE(SUM(blk),0) AS BIGINT) AS blk, CAST(COALESCE(SUM(pts),0) AS BIGINT) AS pts
  FROM short GROUP BY game_date, team, opponent, phase
), ot AS (
  SELECT game_date, team,
    CAST(COALESCE(SUM(mp),0) AS BIGINT) AS mp, CAST(COALESCE(SUM(made),0) AS BIGINT) AS made,
    CAST(COALESCE(SUM(att),0) AS BIGINT) AS att, CAST(COALESCE(SUM(fg3),0) AS BIGINT) AS fg3,
    CAST(COALESCE(SUM(ft),0) AS BIGINT) AS ft, CAST(COALESCE(SUM(fta),0) AS BIGINT) AS fta,
    CAST(COALESCE(SUM(orb),0) AS BIGINT) AS orb, CAST(COALESCE(SUM(drb),0) AS BIGINT) AS drb,
    CAST(COALESCE(SUM(ast),0) AS BIGINT) AS ast, CAST(COALESCE(SUM(pf),0) AS BIGINT) AS pf,
    CAST(COALESCE(SUM(stl),0) AS BIGINT) AS stl, CAST(COALESCE(SUM(tov),0) AS BIGINT) AS tov,
    CAST(COALESCE(SUM(blk),0) AS BIGINT) AS blk, CAST(COALESCE(SUM(pts),0) AS BIGINT) AS pts
  FROM short GROUP BY game_date, team
), pair AS (
  SELECT t.game_date, t.team, t.opponent, t.phase,
    t.mp AS t_mp, t.made AS t_made, t.att AS t_att, t.fg3 AS t_fg3, t.ft AS t_ft, t.fta AS t_fta,
    t.orb AS t_orb, t.drb AS t_drb, t.ast AS t_ast, t.pf AS t_pf, t.stl AS t_stl, t.tov AS t_tov,
    t.blk AS t_blk, t.pts AS t_pts,
    o.mp AS o_mp, o.made AS o_made, o.att AS o_att, o.fg3 AS o_fg3, o.ft AS o_ft, o.fta AS o_fta,
    o.orb AS o_orb, o.drb AS o_drb, o.ast AS o_ast, o.pf AS o_pf, o.stl AS o_stl, o.tov AS o_tov,
    o.blk AS o_blk, o.pts AS o_pts
  FROM tt t JOIN ot o ON t.game_date = o.game_date AND t.opponent = o.team
),
f AS (
  SELECT *, o_orb / NULLIF(o_orb + t_drb, 0) AS dor_pct, o_made / NULLIF(o_att, 0) AS dfg_pct,
    t_att + 0.4 * t_fta - 1.07 * (t_orb / NULLIF(t_orb + o_drb, 0)) * t_att - t_made + t_tov AS def_poss
  FROM pair
)
SELECT game_date, team, opponent, dor_pct, dfg_pct,
  dfg_pct * (1 - dor_pct) / NULLIF(dfg_pct * (1 - dor_pct) + (1 - dfg_pct) * dor_pct, 0) AS fmwt, def_poss
FROM f
