SELECT *, if(objeto = 'staging.etl_log', (SELECT count(*) FROM etl_log), 0) AS filas
FROM (VALUES
    ('staging.stg_reps_prestadores', 'USER_TABLE', 24),
    ('staging.stg_ciips_capacidad_instalada', 'USER_TABLE', 22),
    ('staging.etl_log', 'USER_TABLE', 9),
    ('staging.stg_rechazos', 'USER_TABLE', 5),
    ('core.dim_departamento', 'USER_TABLE', 2),
    ('core.dim_municipio', 'USER_TABLE', 3),
    ('core.dim_prestador', 'USER_TABLE', 7),
    ('core.fact_capacidad_instalada', 'USER_TABLE', 6),
    ('core.vw_perfil_detallado_prestadores', 'VIEW', 7),
    ('core.vw_estado_operativo_red_salud', 'VIEW', 6),
    ('core.vw_resumen_capacidad_por_municipio', 'VIEW', 5),
    ('staging.vw_resumen_rechazos_calidad', 'VIEW', 5)
) AS objects (objeto, tipo_objeto, columnas)
