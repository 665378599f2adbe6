-- Share of team plays used while on court.
{_player_metric_terms}
SELECT id, game_date, team, opponent, player_name, usage_rate FROM m
