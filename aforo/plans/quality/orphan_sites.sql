SELECT stg_ciips_id, c_digo_sede, nit_ips,
       EXISTS (SELECT 1 FROM stg_reps_prestadores WHERE numeroidentificacion = nit_ips) AS nit_conocido
FROM stg_ciips_capacidad_instalada
WHERE NOT EXISTS (SELECT 1 FROM stg_reps_prestadores WHERE codigohabilitacionsede = c_digo_sede)
