-- One value: whether the model that staging gives fits its tables.
SELECT NOT EXISTS (
    SELECT 1 FROM {{dim_department}} WHERE length(departamento_nombre) > 150
    UNION ALL
    SELECT 1 FROM {{dim_municipality}}
    WHERE municipio_codigo IS NULL OR length(municipio_codigo) > 10 OR length(municipio_nombre) > 150
    UNION ALL
    SELECT 1 FROM {{dim_provider}}
    WHERE length(nit_prestador) > 20 OR length(codigo_prestador) > 50 OR length(prestador_nombre) > 255
       OR length(clase_prestador) > 100 OR length(naturaleza_juridica) > 100
    UNION ALL
    SELECT 1 FROM {{fact_capacity}} WHERE length(servicio_codigo) > 100 OR length(servicio_nombre) > 500
) AS valid
