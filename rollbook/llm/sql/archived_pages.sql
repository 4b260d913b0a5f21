WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload,
        min(page_id) OVER copies AS first_page,
        strlen(payload) >= 100 AND row_number() OVER (copies ORDER BY page_id) > 1 AS is_revisit
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, ''))
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_page, NULL) AS refers_to,
    coalesce(replace(replace(url, chr(13), '%0D'), chr(10), '%0A'), 'about:blank') AS url
FROM payloads
