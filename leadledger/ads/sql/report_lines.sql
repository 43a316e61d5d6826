-- The lines of each distinct file that are neither blank nor a title or footer, with its header.
WITH numbered AS (
    SELECT file_id,
           unnest(string_split(body, chr(10))) AS raw,
           generate_subscripts(string_split(body, chr(10)), 1)::INTEGER AS line_no
    FROM (SELECT DISTINCT file_id, body FROM ad_reports)
), kept AS (
    SELECT file_id, line_no, rtrim(raw, chr(13)) AS line, string_split(line, chr(9)) AS cells
    FROM numbered
    WHERE NOT regexp_full_match(raw, '[\t-\r\x{85}\pZ]*')
      AND NOT regexp_matches(raw, '^(Total rows|Report name|Report type|Date range)')
)
SELECT *,
       min(line_no) FILTER (len(cells) > 1) OVER per_file AS header_no,
       arg_min(cells, line_no) FILTER (len(cells) > 1) OVER per_file AS header
FROM kept
WINDOW per_file AS (PARTITION BY file_id)
