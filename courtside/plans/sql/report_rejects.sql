-- Every line that fails its layout, with the first reason that applies.
{_parsed_reports}
SELECT file_id, page_no, line_no, 'nightly' AS layout, line, reject_reason AS reason FROM nightly WHERE reject_reason IS NOT NULL
UNION ALL
SELECT file_id, page_no, line_no, 'cumulative_regular', line, reject_reason FROM regular_totals WHERE reject_reason IS NOT NULL
UNION ALL
SELECT file_id, page_no, line_no, 'cumulative_playoffs', line, reject_reason FROM playoff_totals WHERE reject_reason IS NOT NULL
