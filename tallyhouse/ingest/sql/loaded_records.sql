-- The rows that loading all deliveries of one feed and format, on their own, leaves in the base table.
-- uses: committed_records, stored_keys
WITH held AS (
    -- Turn 0 is the base table.
    SELECT feed, file_format, key_value, turn, count(*) AS copies
    FROM (
        SELECT feed, file_format, key_value, turn FROM committed_records
        UNION ALL SELECT feed, unnest(['csv', 'json']), key_value, 0 FROM stored_keys
    )
    WHERE key_value IS NOT NULL
    GROUP BY ALL
),
outcomes AS (
    -- The first turn of a key decides how many rows it has, and the last one what they hold.
    SELECT feed, file_format, key_value, max(turn) AS turn, if(count(*) = 1, 1, arg_min(copies, turn)) AS copies
    FROM held
    GROUP BY ALL
)
SELECT feed, file_format, key_value, texts, 'batch-' || drop_date AS batch_id,
       unnest(range(coalesce(copies, 1))) AS copy
FROM committed_records
LEFT JOIN outcomes USING (feed, file_format, key_value, turn)
WHERE key_value IS NULL OR copies IS NOT NULL
