SELECT * EXCLUDE (es_numerica) FROM {{series_reports}}
QUALIFY fecha_corte = max(fecha_corte) OVER (PARTITION BY sede, grupo, servicio)
