-- Nightly lines cut into the box-score layout, bad lines left out.
{_parsed_reports}
SELECT file_id, page_no, line_no, phase, game_date, team, opponent, player_name, position, games_played, minutes_played, field_goals, field_goal_attempts, three_point_field_goals, three_point_field_goal_attempts, free_throws, free_throw_attempts, offensive_rebounds, defensive_rebounds, total_rebounds, assists, personal_fouls, disqualifications, steals, turnovers, blocks, points_scored
FROM nightly WHERE reject_reason IS NULL
