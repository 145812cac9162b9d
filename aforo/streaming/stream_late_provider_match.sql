SELECT stg_ciips_id, min(entry.fecha_carga) AS registrado_en,
       CASE WHEN registrado_en IS NULL THEN 'RECHAZADO'
            WHEN registrado_en <= record.fecha_carga THEN 'INMEDIATO' ELSE 'TARDIO' END AS estado
FROM stg_ciips_capacidad_instalada AS record
LEFT JOIN stg_reps_prestadores AS entry
    ON numeroidentificacion IS NOT DISTINCT FROM nit_ips
   AND entry.fecha_carga <= record.fecha_carga + INTERVAL 30 DAYS
GROUP BY stg_ciips_id, record.fecha_carga
