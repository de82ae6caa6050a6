-- Every archived record, with its values as a list of texts and the reason if it is malformed.
-- uses: feed_columns
WITH split AS (
    SELECT *,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS texts,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AND len(texts) = len(names) AS has_shape
    FROM stage_lines JOIN feed_columns USING (feed)
    WHERE file_format = 'csv' AND line_no <> 1 AND line <> ''
    UNION ALL BY NAME
    SELECT *,
           if(json_valid(line), line, NULL) AS document,
           json_type(document) IS NOT DISTINCT FROM 'OBJECT' AS has_shape,
           [json_extract_string(document, '$.' || name) FOR name IN names] AS texts,
           [json_type(document, '$.' || name) FOR name IN names] AS json_types
    FROM stage_lines JOIN feed_columns USING (feed)
    WHERE file_format = 'json' AND feed = 'orders' AND line <> ''
),
fields AS (
    SELECT line_id, unnest(names) AS name, unnest(types) AS type, unnest(texts) AS text,
           unnest(json_types) AS json_type,
           generate_subscripts(names, 1) AS position
    FROM split
    WHERE has_shape
),
misfits AS (
    SELECT line_id, arg_min(name, position) AS bad_column
    FROM fields
    WHERE text IS NOT NULL AND NOT (
        CASE WHEN json_type IS NULL THEN true
             WHEN type IN ('text', 'date') THEN json_type = 'VARCHAR'
             ELSE json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') END
        AND CASE WHEN type LIKE '%int' THEN regexp_full_match(text, '[+-]?\d+')
                 WHEN type LIKE 'decimal%' THEN json_type IS NOT NULL OR regexp_full_match(text, '[+-]?\d+(\.\d+)?')
                 WHEN type = 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text > '0001'
                 ELSE type = 'text' OR lower(text) IN ('true', 'false') END
        AND CASE type WHEN 'bigint' THEN try_cast(text AS BIGINT) IS NOT NULL
                      WHEN 'int' THEN try_cast(text AS INT) IS NOT NULL
                      WHEN 'decimal(16,4)' THEN try_cast(text AS DECIMAL(16, 4)) IS NOT NULL
                      WHEN 'decimal(12,2)' THEN try_cast(text AS DECIMAL(12, 2)) IS NOT NULL
                      WHEN 'decimal(4,2)' THEN try_cast(text AS DECIMAL(4, 2)) IS NOT NULL
                      WHEN 'date' THEN try_cast(text AS DATE) IS NOT NULL
                      ELSE true END
    )
    GROUP BY ALL
)
SELECT line_id, file_name, feed, file_format, drop_date, line_no, line, texts,
       try_cast(texts[1] AS BIGINT) AS key_value,
       CASE WHEN NOT has_shape THEN 'shape' WHEN bad_column IS NOT NULL THEN 'value' END AS reason, bad_column
FROM split LEFT JOIN misfits USING (line_id)
