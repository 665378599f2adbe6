-- 'First Last Suffix' names rebuilt from season-total names, with fallback keys.
{_parsed_reports},
n AS (
  SELECT file_id, page_no, line_no, name_team,
    string_split(name_team, ',')[1] AS surname,
    trim(string_split(name_team, ',')[2]) AS given
  FROM regular_totals WHERE reject_reason IS NULL
)
SELECT file_id, page_no, line_no, name_team,
  CASE WHEN len(string_split(given, ' ')) = 2
    THEN string_split(given, ' ')[1] || ' ' || surname || ' ' || string_split(given, ' ')[2]
    ELSE given || ' ' || surname END AS full_name,
  string_split(given, ' ')[1] AS fallback_first,
  surname AS fallback_last
FROM n
