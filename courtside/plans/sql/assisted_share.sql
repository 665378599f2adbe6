-- Floor share and estimated share of made baskets that were assisted.
{_player_metric_terms}
SELECT id, game_date, team, opponent, player_name, floor_share, qast FROM m
