-- Scoring possessions and their parts.
{_player_metric_terms}
SELECT id, game_date, team, opponent, player_name, fg_part, ast_part, ft_part, orb_part, sc_poss FROM m
