-- First-name and surname lookup keys of every stored row.
SELECT line_id, player_name,
  CASE WHEN strpos(player_name, ',') > 0
    THEN NULLIF(regexp_extract(substr(player_name, strpos(player_name, ',') + 1), '\S+', 0), '') END AS first_key,
  CASE WHEN strpos(player_name, ',') > 0
    THEN NULLIF(regexp_extract(substr(player_name, 1, strpos(player_name, ',') - 1), '\S+', 0), '') END AS last_key
FROM box_scores
