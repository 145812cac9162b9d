SELECT stg_ciips_id, nit_ips, nit_canonico,
       count(prestador_id) AS candidatos, min(prestador_id) AS prestador_id
FROM (
    SELECT stg_ciips_id, nit_ips,
           nullif(ltrim(regexp_replace(nit_ips, '(?s)-.*|[^0-9]', '', 'g'), '0'), '') AS nit_canonico
    FROM {{rejected_records}}
)
LEFT JOIN {{dim_provider}}
    ON nit_canonico = ltrim(regexp_replace(nit_prestador, '(?s)-.*|[^0-9]', '', 'g'), '0')
GROUP BY ALL
