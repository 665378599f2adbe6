-- Stops per opponent possession over team minutes (the stored formula).
{_player_metric_terms}
SELECT id, game_date, team, opponent, player_name, stops, stop_pct FROM m
