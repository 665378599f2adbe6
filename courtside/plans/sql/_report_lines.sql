WITH pieces AS (
  SELECT file_id, report_kind, feed, landed_at,
    unnest(string_split(content, chr(10) || chr(10) || chr(10) || chr(10))) AS page,
    unnest(generate_series(0, len(string_split(content, chr(10) || chr(10) || chr(10) || chr(10))) - 1)) AS page_no
  FROM report_files
),
pages AS (
  SELECT file_id, report_kind, feed, landed_at, CAST(page_no AS INTEGER) AS page_no, page,
    CASE WHEN starts_with(page, 'PLAYOFFS / INCLUDES GAMES OF ') OR starts_with(page, chr(10) || chr(10))
      THEN 'playoffs' ELSE 'regular' END AS phase
  FROM pieces WHERE regexp_matches(page, '\S')
),
cleaned AS (
  SELECT *, CASE WHEN phase = 'playoffs'
      THEN regexp_replace(page, 'PLAYOFFS / INCLUDES GAMES OF [^\n]*|\n\n+', '', 'g')
      ELSE replace(page, chr(10) || chr(10), '') END AS body
  FROM pages
),
line_pieces AS (
  SELECT file_id, report_kind, feed, landed_at, page_no, phase,
    unnest(string_split(body, chr(10))) AS line,
    unnest(generate_series(0, len(string_split(body, chr(10))) - 1)) AS line_no
  FROM cleaned
),
report_lines AS (
  SELECT file_id, report_kind, feed, landed_at, page_no, CAST(line_no AS INTEGER) AS line_no, phase, line
  FROM line_pieces WHERE line_no > 0 AND regexp_matches(line, '\S')
)
