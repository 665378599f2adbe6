-- Individual stops plus a minutes-weighted share of team stops.
{_player_metric_terms}
SELECT id, game_date, team, opponent, player_name, stops1, stops2, stops FROM m
