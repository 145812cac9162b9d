SELECT * FROM stg_ciips_capacidad_instalada
UNION ALL
SELECT (SELECT coalesce(max(stg_ciips_id), 0) FROM stg_ciips_capacidad_instalada)
           + row_number() OVER (ORDER BY ordinal),
       * EXCLUDE (ordinal)
FROM (SELECT min(stg_ciips_id) AS ordinal, * EXCLUDE (stg_ciips_id) FROM {{stage_capacity}} GROUP BY ALL)
