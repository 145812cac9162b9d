SELECT nit_ips, count(*) AS registros
FROM stg_ciips_capacidad_instalada
WHERE nit_ips IS NOT NULL
GROUP BY 1
QUALIFY 1000 * registros >= sum(registros) OVER ()
