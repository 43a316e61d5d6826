-- uses: report_file_status, report_lines
SELECT file_id, 0 AS line_no, cabinet_id, report_kind, report_date, NULL AS line, status AS reason
FROM report_file_status
WHERE status <> 'ok'
UNION ALL
SELECT file_id, line_no, cabinet_id, report_kind, report_date, line,
       CASE WHEN len(cells) <> len(header) THEN 'wrong_width'
            WHEN cells[list_position(header, 'Date')] <> report_date::VARCHAR THEN 'bad_date'
       END AS reason
FROM report_lines JOIN report_file_status USING (file_id)
WHERE status = 'ok' AND line_no > header_no AND reason IS NOT NULL
