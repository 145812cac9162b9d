SELECT dataset, download_id, page_offset, request_id, fetched_at, len(records) AS registros
FROM {{answered_pages}}
