-- The earliest good response of each page.
SELECT * FROM {{good_responses}}
WHERE request_kind = 'page' AND page_offset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, download_id, page_offset ORDER BY request_id) = 1
