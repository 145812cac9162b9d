SELECT stg_ciips_id, nit_ips, fecha_corte_capacidad,
       numero_version, prestador_nombre, naturaleza_juridica, municipio_codigo
FROM {{cleaned_capacity}}
LEFT JOIN {{provider_history}}
    ON nit_ips = nit_prestador AND valido_desde <= fecha_corte_capacidad
   AND fecha_corte_capacidad < coalesce(valido_hasta, DATE 'infinity')
