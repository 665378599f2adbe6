-- Landed report files with their length in characters.
SELECT file_id, feed, report_kind, file_name, landed_at, content, CAST(length(content) AS INTEGER) AS n_chars
FROM report_files
