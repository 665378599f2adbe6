-- Points produced and their parts.
{_player_metric_terms}
SELECT id, game_date, team, opponent, player_name, pprod_fg, pprod_ast, pprod_orb, pprod FROM m
