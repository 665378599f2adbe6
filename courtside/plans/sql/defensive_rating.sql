-- Team defensive rating moved a fifth of the way toward the player's own.
{_player_metric_terms}
SELECT id, game_date, team, opponent, player_name, stops, stop_pct, team_def_rating, def_rating FROM m
