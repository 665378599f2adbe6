-- Nightly fields cast to their declared types, no line rejected.
{_parsed_reports}
SELECT file_id, page_no, line_no, game_date, team, opponent, player_name, position, minutes_played, points_scored
FROM nightly
