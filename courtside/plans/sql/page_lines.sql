-- Data lines of every page after banner and blank-line removal.
{_report_lines}
SELECT file_id, report_kind, page_no, line_no, phase, line FROM report_lines
