-- One row per (line_id, rule) a stored row breaks; a rule that reads a NULL stat is not broken.
WITH r AS (
  SELECT line_id, 'rebounds' AS rule, total_rebounds <> offensive_rebounds + defensive_rebounds AS broken FROM box_scores
  UNION ALL SELECT line_id, 'points', points_scored <> 2 * field_goals + 3 * three_point_field_goals + free_throws FROM box_scores
  UNION ALL SELECT line_id, 'made_over_attempts', (field_goals > field_goal_attempts
    OR three_point_field_goals > three_point_field_goal_attempts OR free_throws > free_throw_attempts)
    AND field_goals + field_goal_attempts + three_point_field_goals + three_point_field_goal_attempts
      + free_throws + free_throw_attempts IS NOT NULL FROM box_scores
  UNION ALL SELECT line_id, 'fouls', personal_fouls > 6 FROM box_scores
  UNION ALL SELECT line_id, 'no_minutes', minutes_played = 0 AND (field_goals > 0 OR field_goal_attempts > 0
    OR three_point_field_goals > 0 OR three_point_field_goal_attempts > 0 OR free_throws > 0
    OR free_throw_attempts > 0 OR offensive_rebounds > 0 OR defensive_rebounds > 0 OR total_rebounds > 0
    OR assists > 0 OR personal_fouls > 0 OR disqualifications > 0 OR steals > 0 OR turnovers > 0
    OR blocks > 0 OR points_scored > 0)
    AND field_goals + field_goal_attempts + three_point_field_goals + three_point_field_goal_attempts + free_throws
      + free_throw_attempts + offensive_rebounds + defensive_rebounds + total_rebounds + assists + personal_fouls
      + disqualifications + steals + turnovers + blocks + points_scored IS NOT NULL FROM box_scores
  UNION ALL SELECT line_id, 'negative', (games_played < 0 OR minutes_played < 0 OR field_goals < 0
    OR field_goal_attempts < 0 OR three_point_field_goals < 0 OR three_point_field_goal_attempts < 0
    OR free_throws < 0 OR free_throw_attempts < 0 OR offensive_rebounds < 0 OR defensive_rebounds < 0
    OR total_rebounds < 0 OR assists < 0 OR personal_fouls < 0 OR disqualifications < 0 OR steals < 0
    OR turnovers < 0 OR blocks < 0 OR points_scored < 0)
    AND games_played + minutes_played + field_goals + field_goal_attempts + three_point_field_goals
      + three_point_field_goal_attempts + free_throws + free_throw_attempts + offensive_rebounds + defensive_rebounds
      + total_rebounds + assists + personal_fouls + disqualifications + steals + turnovers + blocks
      + points_scored IS NOT NULL FROM box_scores
)
SELECT line_id, rule FROM r WHERE broken
