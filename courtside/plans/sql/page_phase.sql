-- Playoff or regular-season routing of every non-blank page.
{_report_lines}
SELECT file_id, report_kind, page_no, phase FROM pages
