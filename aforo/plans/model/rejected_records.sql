SELECT *,
       concat_ws(' | ',
                 CASE WHEN coalesce(nit_ips, '') = '' THEN 'NIT_NULO_O_VACIO' END,
                 'NIT_NO_EXISTE_EN_REPS',
                 CASE WHEN capacidad_cantidad < 0 THEN 'CANTIDAD_NO_NUMERICA' END) AS motivo_rechazo
FROM {{matched_records}}
WHERE prestador_id IS NULL
