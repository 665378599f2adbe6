-- Regular-season total lines cut into their layout, bad lines left out.
{_parsed_reports}
SELECT file_id, page_no, line_no, scope, team, rs, name_team, games_played, games_started, tot_min, fg, fga, fg_pct, fg3, fg3a, fg3_pct, ft, fta, ft_pct, off_reb, def_reb, tot_reb, ast, pf, dq, st, tr_ovr, blks, tot_pts, ppg, high
FROM regular_totals WHERE reject_reason IS NULL
