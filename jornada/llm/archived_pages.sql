-- Which pages are stored and which revisit another (DuckDB dialect, which has no base32 for the digest).
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       if(page_id = max(page_id) OVER payload, 'response', 'revisit') AS record_type,
       nullif(max(page_id) OVER payload, page_id) AS refers_to
FROM pages
WINDOW payload AS (PARTITION BY coalesce(html, ''))
