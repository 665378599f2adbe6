-- Player-game id of every stored row.
SELECT line_id,
  strftime(game_date, '%Y%m%d') || CAST(player_id AS VARCHAR)
    || CASE WHEN player_id = -1 THEN ':' || team || ':' || player_name ELSE '' END AS id
FROM box_scores
