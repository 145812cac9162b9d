WITH pages AS (
    SELECT dataset, download_id, page_offset, count(*) AS requests,
           count(*) FILTER (request_id NOT IN (SELECT request_id FROM {{good_responses}})) AS failures
    FROM api_responses
    WHERE request_kind = 'page' AND page_offset IS NOT NULL
    GROUP BY ALL
), outcomes AS (
    SELECT dataset, download_id,
           count(page_offset) AS paginas,
           coalesce(sum(requests), 0)::BIGINT AS solicitudes,
           coalesce(sum(failures), 0)::BIGINT AS fallidas,
           coalesce(sum(len(records)), 0)::BIGINT AS registros,
           CASE WHEN count(page_offset) > count(records) THEN 'FALLIDA'
                WHEN min(len(records)) = 0 THEN 'COMPLETA'
                ELSE 'INTERRUMPIDA' END AS estado,
           min(page_offset) FILTER (records IS NULL) AS first_failed,
           coalesce(arg_max(page_offset + len(records), page_offset), 0) AS reached
    FROM (SELECT DISTINCT dataset, download_id FROM api_responses)
    LEFT JOIN pages USING (dataset, download_id)
    LEFT JOIN {{answered_pages}} USING (dataset, download_id, page_offset)
    GROUP BY dataset, download_id
)
SELECT * EXCLUDE (first_failed, reached),
       CASE estado WHEN 'FALLIDA' THEN first_failed WHEN 'INTERRUMPIDA' THEN reached END AS reanudar_en
FROM outcomes
