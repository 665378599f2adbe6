-- Non-blank pages of every report with their phase and raw text.
{_report_lines}
SELECT file_id, page_no, phase, page FROM pages
