-- Each paired player line with its team's and opponent's game totals.
{_player_metric_terms}
SELECT id, game_date, team, opponent, player_name, player_id, mp, made, att, fg, fga, fg3, fg3a, ft, fta,
  orb, drb, ast, pf, stl, tov, blk, pts,
  t_mp, t_made, t_att, t_fg3, t_ft, t_fta, t_orb, t_drb, t_ast, t_pf, t_stl, t_tov, t_blk, t_pts,
  o_mp, o_made, o_att, o_fg3, o_ft, o_fta, o_orb, o_drb, o_ast, o_pf, o_stl, o_tov, o_blk, o_pts
FROM ctx
