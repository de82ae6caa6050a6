-- Each page's payload size and base32 SHA-1, and whether it revisits the largest page id with the same payload.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex_digest FROM pages
),
grouped AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS response FROM payloads)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four base32 digits.
       array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(hex_digest, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31)]), '')
           AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM grouped
