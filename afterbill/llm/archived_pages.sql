WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567' AS digits
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           digits[1 + ((('0x' || substr(hex, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) & 31)] FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
