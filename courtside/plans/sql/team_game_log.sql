-- Points for and against, possessions and ratings of every paired team-game.
{_player_metric_terms}
SELECT game_date, team, opponent, phase, t_pts AS pts_for, o_pts AS pts_against, game_poss,
  100 * t_pts / NULLIF(game_poss, 0) AS off_rtg,
  100 * o_pts / NULLIF(game_poss, 0) AS def_rtg,
  100 * t_pts / NULLIF(game_poss, 0) - 100 * o_pts / NULLIF(game_poss, 0) AS net_rtg
FROM team2
