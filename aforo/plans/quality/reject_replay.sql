WITH readable AS (
    SELECT rechazo_id,
           if(json_type(copy, '$.nit_prestador') = 'VARCHAR', copy ->> 'nit_prestador', NULL) AS nit,
           if(json_type(copy, '$.servicio_codigo') = 'VARCHAR', copy ->> 'servicio_codigo', NULL) AS code,
           if(json_type(copy, '$.servicio_nombre') = 'VARCHAR', copy ->> 'servicio_nombre', NULL) AS service,
           if(json_type(copy, '$.capacidad_cantidad') LIKE '%BIGINT',
              try_cast(copy ->> 'capacidad_cantidad' AS INTEGER), NULL) AS amount,
           copy ->> 'fecha_corte_capacidad' AS written,
           CASE WHEN json_type(copy, '$.fecha_corte_capacidad') LIKE '%BIGINT'
                THEN try(epoch_ms(written::BIGINT)::DATE)
                WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN try_cast(written AS DATE)
           END AS cutoff
    FROM {{archived_copies}}
    WHERE json_exists(copy, '$.nit_prestador')
), matched AS (
    SELECT *, if(prestador_id IS NULL, 'PENDIENTE', 'RECUPERADO') AS outcome
    FROM readable LEFT JOIN {{dim_provider}} ON nit IS NOT DISTINCT FROM nit_prestador
)
SELECT rechazo_id, coalesce(outcome, 'ILEGIBLE') AS estado, nit AS nit_prestador, prestador_id,
       code AS servicio_codigo, service AS servicio_nombre, amount AS capacidad_cantidad,
       if(year(cutoff) BETWEEN 1 AND 9999, cutoff, NULL) AS fecha_corte_capacidad
FROM reject_archive LEFT JOIN matched USING (rechazo_id)
WHERE tabla_origen = 'stg_ciips_capacidad_instalada'
