WITH counts AS (
    SELECT dataset, download_id, records[1] ->> 'count' AS stated,
           if(regexp_full_match(stated, '[0-9]{1,12}'), try_cast(stated AS BIGINT), NULL) AS announced
    FROM {{good_responses}}
    WHERE request_kind = 'count'
    QUALIFY row_number() OVER (PARTITION BY dataset, download_id ORDER BY request_id) = 1
)
SELECT dataset,
       count(*) AS descargas,
       coalesce(sum(announced), 0)::BIGINT AS anunciados,
       sum(registros)::BIGINT AS recibidos,
       count(*) FILTER (announced IS DISTINCT FROM registros) AS descuadradas
FROM {{download_audit}}
LEFT JOIN counts USING (dataset, download_id)
WHERE estado = 'COMPLETA'
GROUP BY dataset
