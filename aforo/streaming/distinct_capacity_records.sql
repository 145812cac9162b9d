SELECT DISTINCT * EXCLUDE (stg_ciips_id, fecha_carga) FROM stg_ciips_capacidad_instalada
