SELECT stg_ciips_id, coalesce(nullif(broken, ''), 'OTRO_ERROR') AS motivo
FROM (
    SELECT *,
           concat_ws(' | ',
                     if(coalesce(nit_ips, '') = '', 'NIT_NULO_O_VACIO', NULL),
                     if(prestador_id IS NULL, 'NIT_NO_EXISTE_EN_REPS', NULL),
                     if(regexp_full_match(num_cantidad_capacidad_instalada, '[0-9]+'),
                        NULL, 'CANTIDAD_NO_NUMERICA')) AS broken
    FROM {{matched_records}}
)
WHERE broken <> '' OR fecha_corte_capacidad IS NULL
