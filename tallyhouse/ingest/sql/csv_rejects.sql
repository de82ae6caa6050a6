-- uses: delivered_records
SELECT line_id, file_name, feed, line_no, line, reason, bad_column
FROM delivered_records
WHERE file_format = 'csv' AND reason IS NOT NULL
