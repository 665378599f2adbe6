WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_date, player_id,
        CASE WHEN player_id = -1 THEN team ELSE '' END,
        CASE WHEN player_id = -1 THEN player_name ELSE '' END
      ORDER BY line_id) AS rn
    FROM box_scores) WHERE rn = 1
),
short AS (
  SELECT game_date, team, opponent, phase, player_name, player_id,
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
tt AS (
  SELECT game_date, team, opponent, phase,
    CAST(COALESCE(SUM(mp),0) AS BIGINT) AS mp, CAST(COALESCE(SUM(made),0) AS BIGINT) AS made,
    CAST(COALESCE(SUM(att),0) AS BIGINT) AS att, CAST(COALESCE(SUM(fg3),0) AS BIGINT) AS fg3,
    CAST(COALESCE(SUM(ft),0) AS BIGINT) AS ft, CAST(COALESCE(SUM(fta),0) AS BIGINT) AS fta,
    CAST(COALESCE(SUM(orb),0) AS BIGINT) AS orb, CAST(COALESCE(SUM(drb),0) AS BIGINT) AS drb,
    CAST(COALESCE(SUM(ast),0) AS BIGINT) AS ast, CAST(COALESCE(SUM(pf),0) AS BIGINT) AS pf,
    CAST(COALESCE(SUM(stl),0) AS BIGINT) AS stl, CAST(COALESCE(SUM(tov),0) AS BIGINT) AS tov,
    CAST(COALESCE(SUM(blk),0) AS BIGINT) AS blk, CAST(COALESCE(SUM(pts),0) AS BIGINT) AS pts
  FROM short GROUP BY game_date, team, opponent, phase
),
ot AS (
  SELECT game_date, team, SUM(mp) AS mp, SUM(made) AS made, SUM(att) AS att, SUM(fg3) AS fg3,
    SUM(ft) AS ft, SUM(fta) AS fta, SUM(orb) AS orb, SUM(drb) AS drb, SUM(ast) AS ast, SUM(pf) AS pf,
    SUM(stl) AS stl, SUM(tov) AS tov, SUM(blk) AS blk, SUM(pts) AS pts
  FROM tt GROUP BY game_date, team
),
pair AS (
  SELECT t.game_date, t.team, t.opponent, t.phase,
    t.mp AS t_mp, t.made AS t_made, t.att AS t_att, t.fg3 AS t_fg3, t.ft AS t_ft, t.fta AS t_fta,
    t.orb AS t_orb, t.drb AS t_drb, t.ast AS t_ast, t.pf AS t_pf, t.stl AS t_stl, t.tov AS t_tov,
    t.blk AS t_blk, t.pts AS t_pts,
    CAST(o.mp AS BIGINT) AS o_mp, CAST(o.made AS BIGINT) AS o_made, CAST(o.att AS BIGINT) AS o_att,
    CAST(o.fg3 AS BIGINT) AS o_fg3, CAST(o.ft AS BIGINT) AS o_ft, CAST(o.fta AS BIGINT) AS o_fta,
    CAST(o.orb AS BIGINT) AS o_orb, CAST(o.drb AS BIGINT) AS o_drb, CAST(o.ast AS BIGINT) AS o_ast,
    CAST(o.pf AS BIGINT) AS o_pf, CAST(o.stl AS BIGINT) AS o_stl, CAST(o.tov AS BIGINT) AS o_tov,
    CAST(o.blk AS BIGINT) AS o_blk, CAST(o.pts AS BIGINT) AS o_pts
  FROM tt t JOIN ot o ON t.game_date = o.game_date AND t.opponent = o.team
),
team1 AS (
  SELECT *,
    t_att + 0.4 * t_fta - 1.07 * (t_orb / NULLIF(t_orb + o_drb, 0)) * (t_att - t_made) + t_tov AS team_poss,
    o_att + 0.4 * o_fta - 1.07 * (o_orb / NULLIF(o_orb + t_drb, 0)) * (o_att - o_made) + o_tov AS opp_poss,
    o_orb / NULLIF(o_orb + t_drb, 0) AS dor_pct,
    o_made / NULLIF(o_att, 0) AS dfg_pct,
    t_att + 0.4 * t_fta - 1.07 * (t_orb / NULLIF(t_orb + o_drb, 0)) * t_att - t_made + t_tov AS ref_def_poss,
    pow(1 - o_ft / NULLIF(o_fta, 0), 2) AS o_ft_miss_sq,
    t_made + (1 - pow(1 - t_ft / NULLIF(t_fta, 0), 2)) * t_fta * 0.4 AS team_scposs,
    t_orb / NULLIF(t_orb + o_drb, 0) AS team_orb_pct
  FROM pair
),
team2 AS (
  SELECT *, 0.5 * (team_poss + opp_poss) AS game_poss,
    dfg_pct * (1 - dor_pct) / NULLIF(dfg_pct * (1 - dor_pct) + (1 - dfg_pct) * dor_pct, 0) AS fmwt,
    o_pts / NULLIF(o_made + (1 - o_ft_miss_sq) * o_fta * 0.4, 0) AS d_pts_per_scposs,
    team_scposs / NULLIF(t_att + 0.4 * t_fta + t_tov, 0) AS team_play_pct
  FROM team1
),
team3 AS (
  SELECT *,
    (1 - team_orb_pct) * team_play_pct
      / NULLIF((1 - team_orb_pct) * team_play_pct + team_orb_pct * (1 - team_play_pct), 0) AS orb_weight
  FROM team2
),
ctx AS (
  SELECT s.*, x.* EXCLUDE (game_date, team, opponent, phase)
  FROM short s JOIN team3 x ON s.game_date = x.game_date AND s.team = x.team
),
p1 AS (
  SELECT *,
    stl + blk * fmwt * (1 - 1.07 * dor_pct) + drb * (1 - fmwt) AS stops1,
    ((o_att - o_made - t_blk) / NULLIF(t_mp, 0) * fmwt * (1 - 1.07 * dor_pct)
      + (o_tov - t_stl) / NULLIF(t_mp, 0)) * mp + pf / NULLIF(t_pf, 0) * 0.4 * o_fta * o_ft_miss_sq AS stops2,
    mp / NULLIF(t_mp / 5, 0) AS floor_share,
    ((t_pts - t_ft) - (pts - ft)) / NULLIF(2 * (t_att - att), 0) AS mate_eff,
    pow(1 - NULLIF(ft, 0) / NULLIF(fta, 0), 2) AS ft_miss_sq,
    round_even(100 * (att + 0.44 * fta + tov) * (t_mp / 5)
      / NULLIF(mp * (t_att + 0.44 * t_fta + t_tov), 0) * 100, 0) / 100 AS usage_rate,
    round_even((pts + 0.4 * made - 0.7 * att - 0.4 * (fta - ft) + 0.7 * orb + 0.3 * drb + stl
      + 0.7 * ast + 0.7 * blk - 0.4 * pf - tov) * 100, 0) / 100 AS game_score,
    COALESCE(round_even((fg + 0.5 * fg3) / NULLIF(att, 0) * 100, 0) / 100, 0.0) AS eff_fg_pct,
    COALESCE(round_even((made + 0.5 * fg3) / NULLIF(att, 0) * 100, 0) / 100, 0.0) AS eff_fg_pct_std,
    CASE WHEN fta > 0 THEN pow(1 - ft / fta, 2) * 0.4 * fta ELSE 0.0 END AS ftx_poss_std
  FROM ctx
),
p2 AS (
  SELECT *, stops1 + stops2 AS stops,
    floor_share * 1.14 * (t_ast - ast) / NULLIF(t_made, 0)
      + ((t_ast * mp * 5 / NULLIF(t_mp, 0)) - ast)
        / NULLIF((t_made * mp * 5 / NULLIF(t_mp, 0)) - made, 0) * (1 - floor_share) AS qast,
    0.5 * mate_eff * ast AS ast_part,
    COALESCE((1 - ft_miss_sq) * 0.4 * fta, 0.0) AS ft_part,
    orb * orb_weight * team_play_pct AS orb_part,
    1 - t_orb / NULLIF(team_scposs, 0) * orb_weight * team_play_pct AS orb_keep,
    (att - made) * (1 - 1.07 * team_orb_pct) AS fgx_poss,
    COALESCE(ft_miss_sq * 0.4 * fta, 0.0) AS ftx_poss,
    (t_made - made + 0.5 * (t_fg3 - fg3)) / NULLIF(t_made - made, 0) * mate_eff * ast AS pprod_ast
  FROM p1
),
p3 AS (
  SELECT *,
    stops * o_mp / NULLIF(ref_def_poss * t_mp, 0) AS stop_pct,
    stops * o_mp / NULLIF(game_poss * mp, 0) AS stop_pct_std,
    100 * (o_pts / NULLIF(ref_def_poss, 0)) AS tdr,
    100 * (o_pts / NULLIF(game_poss, 0)) AS tdr_std,
    1 - 0.5 * (NULLIF(pts - ft, 0) / NULLIF(2 * att, 0)) * qast AS self_share,
    orb_part * t_pts / NULLIF(team_scposs, 0) AS pprod_orb
  FROM p2
),
m AS (
  SELECT *,
    COALESCE(made * self_share, 0.0) AS fg_part,
    COALESCE(2 * (made + 0.5 * fg3) * self_share, 0.0) AS pprod_fg,
    tdr + 0.2 * (100 * d_pts_per_scposs * (1 - stop_pct) - tdr) AS def_rating,
    tdr_std + 0.2 * (100 * d_pts_per_scposs * (1 - stop_pct_std) - tdr_std) AS def_rating_std,
    round_even(tdr * 100, 0) / 100 AS team_def_rating,
    round_even(tdr_std * 100, 0) / 100 AS team_def_rating_std,
    (COALESCE(made * self_share, 0.0) + ast_part + ft_part) * orb_keep + orb_part AS sc_poss,
    (COALESCE(2 * (made + 0.5 * fg3) * self_share, 0.0) + pprod_ast + ft) * orb_keep + pprod_orb AS pprod
  FROM p3
)
