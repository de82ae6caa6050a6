-- The well-formed records of the deliveries that commit when each feed and format is loaded on its own.
-- uses: delivered_records, stored_keys
WITH RECURSIVE records AS (
    SELECT *, dense_rank() OVER (PARTITION BY feed, file_format ORDER BY drop_date) AS turn
    FROM delivered_records
    WHERE reason IS NULL
),
held AS (
    -- Turn 0 is the base table.
    SELECT feed, file_format, key_value, turn, count(*) AS copies
    FROM (
        SELECT feed, file_format, key_value, turn FROM records
        UNION ALL SELECT feed, unnest(['csv', 'json']), key_value, 0 FROM stored_keys
    )
    WHERE key_value IS NOT NULL
    GROUP BY ALL
),
clashes AS (
    -- A delivery is refused if any turn that holds one of its repeated keys was committed before it.
    SELECT feed, file_format, repeated.turn, list(DISTINCT other.turn) AS with_turns
    FROM held AS repeated JOIN held AS other USING (feed, file_format, key_value)
    WHERE repeated.copies > 1
    GROUP BY ALL
),
turns AS (FROM (SELECT DISTINCT feed, file_format, turn FROM records)
    LEFT JOIN clashes USING (feed, file_format, turn)),
progress (feed, file_format, turn, accepted) AS (
    SELECT DISTINCT feed, file_format, 0::BIGINT, [0::BIGINT] FROM turns
    UNION ALL
    SELECT t.feed, t.file_format, t.turn,
           if(list_has_any(accepted, with_turns), accepted, list_append(accepted, t.turn))
    FROM progress AS p JOIN turns AS t ON t.feed = p.feed AND t.file_format = p.file_format AND t.turn = p.turn + 1
),
commits AS (SELECT feed, file_format, turn FROM progress WHERE list_contains(accepted, turn))
FROM records SEMI JOIN commits USING (feed, file_format, turn)
