-- Shooting percentages of every stored row, halves rounded to even.
SELECT line_id,
  round_even(field_goals / NULLIF(field_goal_attempts, 0) * 100, 0) / 100 AS fg_pct,
  round_even(three_point_field_goals / NULLIF(three_point_field_goal_attempts, 0) * 100, 0) / 100 AS three_pct,
  round_even(free_throws / NULLIF(free_throw_attempts, 0) * 100, 0) / 100 AS ft_pct
FROM box_scores
