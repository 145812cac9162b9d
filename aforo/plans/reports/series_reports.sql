-- The last record of each series and cut-off.
SELECT * FROM {{series_records}}
QUALIFY row_number() OVER (PARTITION BY sede, grupo, servicio, fecha_corte ORDER BY stg_ciips_id DESC) = 1
