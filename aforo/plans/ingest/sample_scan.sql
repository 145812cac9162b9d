SELECT * EXCLUDE (fecha_carga) FROM stg_ciips_capacidad_instalada ORDER BY stg_ciips_id LIMIT 1000
