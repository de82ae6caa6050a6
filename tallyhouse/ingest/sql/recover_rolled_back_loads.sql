-- uses: delivered_records, committed_records, stored_keys
WITH committed AS (FROM committed_records WHERE file_format = 'csv'),
retried AS (
    SELECT *, row_number() OVER (PARTITION BY feed, drop_date, key_value
                                 ORDER BY file_name DESC, line_no DESC, line_id DESC) > 1 AS is_repeat
    FROM delivered_records ANTI JOIN committed USING (line_id)
    WHERE file_format = 'csv' AND reason IS NULL
),
writes AS (
    SELECT feed, key_value, drop_date AS day, count(*) AS copies FROM committed GROUP BY ALL
    UNION ALL SELECT feed, key_value, DATE '0001-01-01', count(*) FROM stored_keys GROUP BY ALL
),
-- The first write of a key decides how many rows it has.
stored AS (SELECT feed, key_value, max(day) AS written, arg_min(copies, day) AS copies FROM writes GROUP BY ALL)
SELECT line_id, feed, drop_date, key_value,
       CASE WHEN key_value IS NULL THEN 'inserted'
            WHEN is_repeat THEN 'dropped'
            WHEN written > drop_date THEN 'superseded'
            WHEN copies > 0 OR drop_date > min(drop_date) OVER of_key THEN 'updated'
            ELSE 'inserted' END AS action,
       CASE WHEN key_value IS NOT NULL THEN coalesce(copies, 1) END AS stored_rows,
       CASE WHEN written > max(drop_date) OVER of_key THEN 'batch-' || written
            WHEN key_value IS NOT NULL THEN 'retry-' || max(drop_date) OVER of_key END AS stored_batch_id
FROM retried LEFT JOIN stored USING (feed, key_value)
WINDOW of_key AS (PARTITION BY feed, key_value)
