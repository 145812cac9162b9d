-- The first registry record of each site code.
SELECT * FROM {{cleaned_registry}}
WHERE codigohabilitacionsede IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigohabilitacionsede ORDER BY stg_reps_id) = 1
