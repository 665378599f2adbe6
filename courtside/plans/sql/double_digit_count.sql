-- Number of categories at ten or more of every stored row; NULL when none.
SELECT line_id, CAST(NULLIF(
  (CASE WHEN assists >= 10 THEN 1 ELSE 0 END) + (CASE WHEN blocks >= 10 THEN 1 ELSE 0 END)
  + (CASE WHEN points_scored >= 10 THEN 1 ELSE 0 END) + (CASE WHEN total_rebounds >= 10 THEN 1 ELSE 0 END)
  + (CASE WHEN steals >= 10 THEN 1 ELSE 0 END), 0) AS INTEGER) AS dbl_trpl_double
FROM box_scores
