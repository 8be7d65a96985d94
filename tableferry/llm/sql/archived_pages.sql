WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
),
-- Five hexadecimal digits are twenty bits, which are four digits of base32.
hashed AS (
    SELECT *, [('0x' || substr(sha1(payload), 5 * part + 1, 5))::INTEGER FOR part IN range(8)] AS parts FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[(parts[digit // 4 + 1] >> (15 - 5 * (digit % 4))) % 32 + 1]
            FOR digit IN range(32)
        ],
        ''
    ) AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM hashed
