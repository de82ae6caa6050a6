-- uses: delivered_records
SELECT file_name, feed, drop_date,
       count(line_id) - count(reason) AS loaded,
       count(reason) AS rejected,
       count(line_id) FILTER (reason IS NULL AND key_value IS NULL) AS null_keys,
       min(key_value) FILTER (reason IS NULL) AS min_key,
       max(key_value) FILTER (reason IS NULL) AS max_key
FROM (SELECT DISTINCT file_name, feed, drop_date, file_format FROM stage_lines WHERE file_format = 'csv')
LEFT JOIN delivered_records USING (file_name, feed, drop_date, file_format)
GROUP BY ALL
