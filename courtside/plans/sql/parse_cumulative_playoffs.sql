-- Playoff total lines cut into their layout, four fields dropped, bad lines left out.
{_parsed_reports}
SELECT file_id, page_no, line_no, team, name, gms, gms_start, minutes, fg, fga, fg3, fg3a, ft, fta, off_rbd, def_rbd, tot_rbd, ast, pf, dq, stl, tov, blk, pts, hi
FROM playoff_totals WHERE reject_reason IS NULL
