{_report_lines},
nightly_raw AS (
  SELECT file_id, page_no, line_no, phase, line,
    NULLIF(trim(substring(line, 1, 11), ' ' || chr(9) || chr(13)), '') AS r_game_date,
    NULLIF(trim(substring(line, 12, 4), ' ' || chr(9) || chr(13)), '') AS r_team,
    NULLIF(trim(substring(line, 16, 4), ' ' || chr(9) || chr(13)), '') AS r_opponent,
    NULLIF(trim(substring(line, 20, 25), ' ' || chr(9) || chr(13)), '') AS r_player_name,
    NULLIF(trim(substring(line, 45, 7), ' ' || chr(9) || chr(13)), '') AS r_position,
    NULLIF(trim(substring(line, 52, 2), ' ' || chr(9) || chr(13)), '') AS r_games_played,
    NULLIF(trim(substring(line, 54, 5), ' ' || chr(9) || chr(13)), '') AS r_minutes_played,
    NULLIF(trim(substring(line, 59, 3), ' ' || chr(9) || chr(13)), '') AS r_field_goals,
    NULLIF(trim(substring(line, 62, 4), ' ' || chr(9) || chr(13)), '') AS r_field_goal_attempts,
    NULLIF(trim(substring(line, 66, 4), ' ' || chr(9) || chr(13)), '') AS r_three_point_field_goals,
    NULLIF(trim(substring(line, 70, 5), ' ' || chr(9) || chr(13)), '') AS r_three_point_field_goal_attempts,
    NULLIF(trim(substring(line, 75, 3), ' ' || chr(9) || chr(13)), '') AS r_free_throws,
    NULLIF(trim(substring(line, 78, 4), ' ' || chr(9) || chr(13)), '') AS r_free_throw_attempts,
    NULLIF(trim(substring(line, 82, 4), ' ' || chr(9) || chr(13)), '') AS r_offensive_rebounds,
    NULLIF(trim(substring(line, 86, 4), ' ' || chr(9) || chr(13)), '') AS r_defensive_rebounds,
    NULLIF(trim(substring(line, 90, 4), ' ' || chr(9) || chr(13)), '') AS r_total_rebounds,
    NULLIF(trim(substring(line, 94, 5), ' ' || chr(9) || chr(13)), '') AS r_assists,
    NULLIF(trim(substring(line, 99, 4), ' ' || chr(9) || chr(13)), '') AS r_personal_fouls,
    NULLIF(trim(substring(line, 103, 3), ' ' || chr(9) || chr(13)), '') AS r_disqualifications,
    NULLIF(trim(substring(line, 106, 5), ' ' || chr(9) || chr(13)), '') AS r_steals,
    NULLIF(trim(substring(line, 111, 3), ' ' || chr(9) || chr(13)), '') AS r_turnovers,
    NULLIF(trim(substring(line, 114, 4), ' ' || chr(9) || chr(13)), '') AS r_blocks,
    NULLIF(trim(substring(line, 118, 4), ' ' || chr(9) || chr(13)), '') AS r_points_scored
  FROM report_lines WHERE report_kind = 'nightly'
),
nightly_typed AS (
  SELECT file_id, page_no, line_no, phase, line, r_game_date, r_team, r_opponent, r_player_name, r_position, r_games_played, r_minutes_played, r_field_goals, r_field_goal_attempts, r_three_point_field_goals, r_three_point_field_goal_attempts, r_free_throws, r_free_throw_attempts, r_offensive_rebounds, r_defensive_rebounds, r_total_rebounds, r_assists, r_personal_fouls, r_disqualifications, r_steals, r_turnovers, r_blocks, r_points_scored,
    CAST(try_strptime(r_game_date, '%m/%d/%Y') AS DATE) AS game_date,
    r_team AS team,
    r_opponent AS opponent,
    r_player_name AS player_name,
    r_position AS position,
    TRY_CAST(r_games_played AS INTEGER) AS games_played,
    TRY_CAST(r_minutes_played AS INTEGER) AS minutes_played,
    TRY_CAST(r_field_goals AS INTEGER) AS field_goals,
    TRY_CAST(r_field_goal_attempts AS INTEGER) AS field_goal_attempts,
    TRY_CAST(r_three_point_field_goals AS INTEGER) AS three_point_field_goals,
    TRY_CAST(r_three_point_field_goal_attempts AS INTEGER) AS three_point_field_goal_attempts,
    TRY_CAST(r_free_throws AS INTEGER) AS free_throws,
    TRY_CAST(r_free_throw_attempts AS INTEGER) AS free_throw_attempts,
    TRY_CAST(r_offensive_rebounds AS INTEGER) AS offensive_rebounds,
    TRY_CAST(r_defensive_rebounds AS INTEGER) AS defensive_rebounds,
    TRY_CAST(r_total_rebounds AS INTEGER) AS total_rebounds,
    TRY_CAST(r_assists AS INTEGER) AS assists,
    TRY_CAST(r_personal_fouls AS INTEGER) AS personal_fouls,
    TRY_CAST(r_disqualifications AS INTEGER) AS disqualifications,
    TRY_CAST(r_steals AS INTEGER) AS steals,
    TRY_CAST(r_turnovers AS INTEGER) AS turnovers,
    TRY_CAST(r_blocks AS INTEGER) AS blocks,
    TRY_CAST(r_points_scored AS INTEGER) AS points_scored
  FROM nightly_raw
),
nightly AS (
  SELECT file_id, page_no, line_no, phase, line, game_date, team, opponent, player_name, position, games_played, minutes_played, field_goals, field_goal_attempts, three_point_field_goals, three_point_field_goal_attempts, free_throws, free_throw_attempts, offensive_rebounds, defensive_rebounds, total_rebounds, assists, personal_fouls, disqualifications, steals, turnovers, blocks, points_scored,
    CASE WHEN length(line) > 121 THEN 'too_long'
      WHEN r_player_name IS NULL OR strpos(r_player_name, ',') = 0 THEN 'no_comma'
      WHEN game_date IS NULL THEN 'bad_date'
      WHEN (r_games_played IS NOT NULL AND games_played IS NULL) OR (r_minutes_played IS NOT NULL AND minutes_played IS NULL) OR (r_field_goals IS NOT NULL AND field_goals IS NULL) OR (r_field_goal_attempts IS NOT NULL AND field_goal_attempts IS NULL) OR (r_three_point_field_goals IS NOT NULL AND three_point_field_goals IS NULL) OR (r_three_point_field_goal_attempts IS NOT NULL AND three_point_field_goal_attempts IS NULL) OR (r_free_throws IS NOT NULL AND free_throws IS NULL) OR (r_free_throw_attempts IS NOT NULL AND free_throw_attempts IS NULL) OR (r_offensive_rebounds IS NOT NULL AND offensive_rebounds IS NULL) OR (r_defensive_rebounds IS NOT NULL AND defensive_rebounds IS NULL) OR (r_total_rebounds IS NOT NULL AND total_rebounds IS NULL) OR (r_assists IS NOT NULL AND assists IS NULL) OR (r_personal_fouls IS NOT NULL AND personal_fouls IS NULL) OR (r_disqualifications IS NOT NULL AND disqualifications IS NULL) OR (r_steals IS NOT NULL AND steals IS NULL) OR (r_turnovers IS NOT NULL AND turnovers IS NULL) OR (r_blocks IS NOT NULL AND blocks IS NULL) OR (r_points_scored IS NOT NULL AND points_scored IS NULL) THEN 'bad_number' END AS reject_reason
  FROM nightly_typed
),
regular_totals_raw AS (
  SELECT file_id, page_no, line_no, phase, line,
    NULLIF(trim(substring(line, 1, 6), ' ' || chr(9) || chr(13)), '') AS r_scope,
    NULLIF(trim(substring(line, 7, 4), ' ' || chr(9) || chr(13)), '') AS r_team,
    NULLIF(trim(substring(line, 11, 4), ' ' || chr(9) || chr(13)), '') AS r_rs,
    NULLIF(trim(substring(line, 15, 38), ' ' || chr(9) || chr(13)), '') AS r_name_team,
    NULLIF(trim(substring(line, 53, 3), ' ' || chr(9) || chr(13)), '') AS r_games_played,
    NULLIF(trim(substring(line, 56, 3), ' ' || chr(9) || chr(13)), '') AS r_games_started,
    NULLIF(trim(substring(line, 59, 6), ' ' || chr(9) || chr(13)), '') AS r_tot_min,
    NULLIF(trim(substring(line, 65, 5), ' ' || chr(9) || chr(13)), '') AS r_fg,
    NULLIF(trim(substring(line, 70, 6), ' ' || chr(9) || chr(13)), '') AS r_fga,
    NULLIF(trim(substring(line, 76, 6), ' ' || chr(9) || chr(13)), '') AS r_fg_pct,
    NULLIF(trim(substring(line, 82, 5), ' ' || chr(9) || chr(13)), '') AS r_fg3,
    NULLIF(trim(substring(line, 87, 5), ' ' || chr(9) || chr(13)), '') AS r_fg3a,
    NULLIF(trim(substring(line, 92, 6), ' ' || chr(9) || chr(13)), '') AS r_fg3_pct,
    NULLIF(trim(substring(line, 98, 5), ' ' || chr(9) || chr(13)), '') AS r_ft,
    NULLIF(trim(substring(line, 103, 5), ' ' || chr(9) || chr(13)), '') AS r_fta,
    NULLIF(trim(substring(line, 108, 6), ' ' || chr(9) || chr(13)), '') AS r_ft_pct,
    NULLIF(trim(substring(line, 114, 5), ' ' || chr(9) || chr(13)), '') AS r_off_reb,
    NULLIF(trim(substring(line, 119, 5), ' ' || chr(9) || chr(13)), '') AS r_def_reb,
    NULLIF(trim(substring(line, 124, 5), ' ' || chr(9) || chr(13)), '') AS r_tot_reb,
    NULLIF(trim(substring(line, 129, 5), ' ' || chr(9) || chr(13)), '') AS r_ast,
    NULLIF(trim(substring(line, 134, 5), ' ' || chr(9) || chr(13)), '') AS r_pf,
    NULLIF(trim(substring(line, 139, 5), ' ' || chr(9) || chr(13)), '') AS r_dq,
    NULLIF(trim(substring(line, 144, 5), ' ' || chr(9) || chr(13)), '') AS r_st,
    NULLIF(trim(substring(line, 149, 5), ' ' || chr(9) || chr(13)), '') AS r_tr_ovr,
    NULLIF(trim(substring(line, 154, 5), ' ' || chr(9) || chr(13)), '') AS r_blks,
    NULLIF(trim(substring(line, 159, 6), ' ' || chr(9) || chr(13)), '') AS r_tot_pts,
    NULLIF(trim(substring(line, 165, 5), ' ' || chr(9) || chr(13)), '') AS r_ppg,
    NULLIF(trim(substring(line, 170, 3), ' ' || chr(9) || chr(13)), '') AS r_high
  FROM report_lines WHERE report_kind = 'cumulative' AND phase = 'regular'
),
regular_totals_typed AS (
  SELECT file_id, page_no, line_no, phase, line, r_scope, r_team, r_rs, r_name_team, r_games_played, r_games_started, r_tot_min, r_fg, r_fga, r_fg_pct, r_fg3, r_fg3a, r_fg3_pct, r_ft, r_fta, r_ft_pct, r_off_reb, r_def_reb, r_tot_reb, r_ast, r_pf, r_dq, r_st, r_tr_ovr, r_blks, r_tot_pts, r_ppg, r_high,
    r_scope AS scope,
    r_team AS team,
    r_rs AS rs,
    r_name_team AS name_team,
    TRY_CAST(r_games_played AS INTEGER) AS games_played,
    TRY_CAST(r_games_started AS INTEGER) AS games_started,
    TRY_CAST(r_tot_min AS INTEGER) AS tot_min,
    TRY_CAST(r_fg AS INTEGER) AS fg,
    TRY_CAST(r_fga AS INTEGER) AS fga,
    TRY_CAST(r_fg_pct AS DOUBLE) AS fg_pct,
    TRY_CAST(r_fg3 AS INTEGER) AS fg3,
    TRY_CAST(r_fg3a AS INTEGER) AS fg3a,
    TRY_CAST(r_fg3_pct AS DOUBLE) AS fg3_pct,
    TRY_CAST(r_ft AS INTEGER) AS ft,
    TRY_CAST(r_fta AS INTEGER) AS fta,
    TRY_CAST(r_ft_pct AS DOUBLE) AS ft_pct,
    TRY_CAST(r_off_reb AS INTEGER) AS off_reb,
    TRY_CAST(r_def_reb AS INTEGER) AS def_reb,
    TRY_CAST(r_tot_reb AS INTEGER) AS tot_reb,
    TRY_CAST(r_ast AS INTEGER) AS ast,
    TRY_CAST(r_pf AS INTEGER) AS pf,
    TRY_CAST(r_dq AS INTEGER) AS dq,
    TRY_CAST(r_st AS INTEGER) AS st,
    TRY_CAST(r_tr_ovr AS INTEGER) AS tr_ovr,
    TRY_CAST(r_blks AS INTEGER) AS blks,
    TRY_CAST(r_tot_pts AS INTEGER) AS tot_pts,
    TRY_CAST(r_ppg AS DOUBLE) AS ppg,
    TRY_CAST(r_high AS INTEGER) AS high
  FROM regular_totals_raw
),
regular_totals AS (
  SELECT file_id, page_no, line_no, phase, line, scope, team, rs, name_team, games_played, games_started, tot_min, fg, fga, fg_pct, fg3, fg3a, fg3_pct, ft, fta, ft_pct, off_reb, def_reb, tot_reb, ast, pf, dq, st, tr_ovr, blks, tot_pts, ppg, high,
    CASE WHEN length(line) > 172 THEN 'too_long'
      WHEN r_name_team IS NULL OR strpos(r_name_team, ',') = 0 THEN 'no_comma'
      WHEN (r_games_played IS NOT NULL AND games_played IS NULL) OR (r_games_started IS NOT NULL AND games_started IS NULL) OR (r_tot_min IS NOT NULL AND tot_min IS NULL) OR (r_fg IS NOT NULL AND fg IS NULL) OR (r_fga IS NOT NULL AND fga IS NULL) OR (r_fg_pct IS NOT NULL AND fg_pct IS NULL) OR (r_fg3 IS NOT NULL AND fg3 IS NULL) OR (r_fg3a IS NOT NULL AND fg3a IS NULL) OR (r_fg3_pct IS NOT NULL AND fg3_pct IS NULL) OR (r_ft IS NOT NULL AND ft IS NULL) OR (r_fta IS NOT NULL AND fta IS NULL) OR (r_ft_pct IS NOT NULL AND ft_pct IS NULL) OR (r_off_reb IS NOT NULL AND off_reb IS NULL) OR (r_def_reb IS NOT NULL AND def_reb IS NULL) OR (r_tot_reb IS NOT NULL AND tot_reb IS NULL) OR (r_ast IS NOT NULL AND ast IS NULL) OR (r_pf IS NOT NULL AND pf IS NULL) OR (r_dq IS NOT NULL AND dq IS NULL) OR (r_st IS NOT NULL AND st IS NULL) OR (r_tr_ovr IS NOT NULL AND tr_ovr IS NULL) OR (r_blks IS NOT NULL AND blks IS NULL) OR (r_tot_pts IS NOT NULL AND tot_pts IS NULL) OR (r_ppg IS NOT NULL AND ppg IS NULL) OR (r_high IS NOT NULL AND high IS NULL) THEN 'bad_number' END AS reject_reason
  FROM regular_totals_typed
),
playoff_totals_raw AS (
  SELECT file_id, page_no, line_no, phase, line,
    NULLIF(trim(substring(line, 1, 7), ' ' || chr(9) || chr(13)), '') AS r_ident,
    NULLIF(trim(substring(line, 8, 6), ' ' || chr(9) || chr(13)), '') AS r_scope,
    NULLIF(trim(substring(line, 14, 4), ' ' || chr(9) || chr(13)), '') AS r_team,
    NULLIF(trim(substring(line, 18, 4), ' ' || chr(9) || chr(13)), '') AS r_roster_sts,
    NULLIF(trim(substring(line, 22, 24), ' ' || chr(9) || chr(13)), '') AS r_name,
    NULLIF(trim(substring(line, 46, 32), ' ' || chr(9) || chr(13)), '') AS r_team_name_2,
    NULLIF(trim(substring(line, 78, 2), ' ' || chr(9) || chr(13)), '') AS r_gms,
    NULLIF(trim(substring(line, 80, 5), ' ' || chr(9) || chr(13)), '') AS r_gms_start,
    NULLIF(trim(substring(line, 85, 6), ' ' || chr(9) || chr(13)), '') AS r_minutes,
    NULLIF(trim(substring(line, 91, 5), ' ' || chr(9) || chr(13)), '') AS r_fg,
    NULLIF(trim(substring(line, 96, 5), ' ' || chr(9) || chr(13)), '') AS r_fga,
    NULLIF(trim(substring(line, 101, 4), ' ' || chr(9) || chr(13)), '') AS r_fg3,
    NULLIF(trim(substring(line, 105, 7), ' ' || chr(9) || chr(13)), '') AS r_fg3a,
    NULLIF(trim(substring(line, 112, 4), ' ' || chr(9) || chr(13)), '') AS r_ft,
    NULLIF(trim(substring(line, 116, 5), ' ' || chr(9) || chr(13)), '') AS r_fta,
    NULLIF(trim(substring(line, 121, 5), ' ' || chr(9) || chr(13)), '') AS r_off_rbd,
    NULLIF(trim(substring(line, 126, 4), ' ' || chr(9) || chr(13)), '') AS r_def_rbd,
    NULLIF(trim(substring(line, 130, 6), ' ' || chr(9) || chr(13)), '') AS r_tot_rbd,
    NULLIF(trim(substring(line, 136, 6), ' ' || chr(9) || chr(13)), '') AS r_ast,
    NULLIF(trim(substring(line, 142, 4), ' ' || chr(9) || chr(13)), '') AS r_pf,
    NULLIF(trim(substring(line, 146, 4), ' ' || chr(9) || chr(13)), '') AS r_dq,
    NULLIF(trim(substring(line, 150, 6), ' ' || chr(9) || chr(13)), '') AS r_stl,
    NULLIF(trim(substring(line, 156, 4), ' ' || chr(9) || chr(13)), '') AS r_tov,
    NULLIF(trim(substring(line, 160, 6), ' ' || chr(9) || chr(13)), '') AS r_blk,
    NULLIF(trim(substring(line, 166, 5), ' ' || chr(9) || chr(13)), '') AS r_pts,
    NULLIF(trim(substring(line, 171, 3), ' ' || chr(9) || chr(13)), '') AS r_hi
  FROM report_lines WHERE report_kind = 'cumulative' AND phase = 'playoffs'
),
playoff_totals_typed AS (
  SELECT file_id, page_no, line_no, phase, line, r_ident, r_scope, r_team, r_roster_sts, r_name, r_team_name_2, r_gms, r_gms_start, r_minutes, r_fg, r_fga, r_fg3, r_fg3a, r_ft, r_fta, r_off_rbd, r_def_rbd, r_tot_rbd, r_ast, r_pf, r_dq, r_stl, r_tov, r_blk, r_pts, r_hi,
    r_ident AS ident,
    r_scope AS scope,
    r_team AS team,
    r_roster_sts AS roster_sts,
    r_name AS name,
    r_team_name_2 AS team_name_2,
    TRY_CAST(r_gms AS INTEGER) AS gms,
    TRY_CAST(r_gms_start AS INTEGER) AS gms_start,
    TRY_CAST(r_minutes AS INTEGER) AS minutes,
    TRY_CAST(r_fg AS INTEGER) AS fg,
    TRY_CAST(r_fga AS INTEGER) AS fga,
    TRY_CAST(r_fg3 AS INTEGER) AS fg3,
    TRY_CAST(r_fg3a AS INTEGER) AS fg3a,
    TRY_CAST(r_ft AS INTEGER) AS ft,
    TRY_CAST(r_fta AS INTEGER) AS fta,
    TRY_CAST(r_off_rbd AS INTEGER) AS off_rbd,
    TRY_CAST(r_def_rbd AS INTEGER) AS def_rbd,
    TRY_CAST(r_tot_rbd AS INTEGER) AS tot_rbd,
    TRY_CAST(r_ast AS INTEGER) AS ast,
    TRY_CAST(r_pf AS INTEGER) AS pf,
    TRY_CAST(r_dq AS INTEGER) AS dq,
    TRY_CAST(r_stl AS INTEGER) AS stl,
    TRY_CAST(r_tov AS INTEGER) AS tov,
    TRY_CAST(r_blk AS INTEGER) AS blk,
    TRY_CAST(r_pts AS INTEGER) AS pts,
    TRY_CAST(r_hi AS INTEGER) AS hi
  FROM playoff_totals_raw
),
playoff_totals AS (
  SELECT file_id, page_no, line_no, phase, line, ident, scope, team, roster_sts, name, team_name_2, gms, gms_start, minutes, fg, fga, fg3, fg3a, ft, fta, off_rbd, def_rbd, tot_rbd, ast, pf, dq, stl, tov, blk, pts, hi,
    CASE WHEN length(line) > 173 THEN 'too_long'
      WHEN r_name IS NULL OR strpos(r_name, ',') = 0 THEN 'no_comma'
      WHEN (r_gms IS NOT NULL AND gms IS NULL) OR (r_gms_start IS NOT NULL AND gms_start IS NULL) OR (r_minutes IS NOT NULL AND minutes IS NULL) OR (r_fg IS NOT NULL AND fg IS NULL) OR (r_fga IS NOT NULL AND fga IS NULL) OR (r_fg3 IS NOT NULL AND fg3 IS NULL) OR (r_fg3a IS NOT NULL AND fg3a IS NULL) OR (r_ft IS NOT NULL AND ft IS NULL) OR (r_fta IS NOT NULL AND fta IS NULL) OR (r_off_rbd IS NOT NULL AND off_rbd IS NULL) OR (r_def_rbd IS NOT NULL AND def_rbd IS NULL) OR (r_tot_rbd IS NOT NULL AND tot_rbd IS NULL) OR (r_ast IS NOT NULL AND ast IS NULL) OR (r_pf IS NOT NULL AND pf IS NULL) OR (r_dq IS NOT NULL AND dq IS NULL) OR (r_stl IS NOT NULL AND stl IS NULL) OR (r_tov IS NOT NULL AND tov IS NULL) OR (r_blk IS NOT NULL AND blk IS NULL) OR (r_pts IS NOT NULL AND pts IS NULL) OR (r_hi IS NOT NULL AND hi IS NULL) THEN 'bad_number' END AS reject_reason
  FROM playoff_totals_typed
)
