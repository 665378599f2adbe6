-- Assists over turnovers of every stored row.
SELECT line_id, round_even(assists / NULLIF(turnovers, 0) * 100, 0) / 100 AS ast_to FROM box_scores
