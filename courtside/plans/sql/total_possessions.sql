-- Missed-shot, missed-free-throw and total possessions.
{_player_metric_terms}
SELECT id, game_date, team, opponent, player_name, fgx_poss, ftx_poss,
  sc_poss + fgx_poss + ftx_poss + tov AS tot_poss
FROM m
