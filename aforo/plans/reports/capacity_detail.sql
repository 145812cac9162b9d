SELECT capacidad_id, departamento_codigo, departamento_nombre, municipio_codigo, municipio_nombre,
       prestador_id, nit_prestador, prestador_nombre,
       servicio_codigo, servicio_nombre, capacidad_cantidad, fecha_corte_capacidad
FROM {{fact_capacity}}
JOIN {{dim_provider}} USING (prestador_id)
JOIN {{dim_municipality}} USING (municipio_codigo)
JOIN {{dim_department}} USING (departamento_codigo)
