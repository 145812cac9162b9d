SELECT department AS departamento_codigo, clean_departamentodededesc AS departamento_nombre
FROM {{cleaned_registry}}
QUALIFY row_number() OVER (PARTITION BY department ORDER BY stg_reps_id) = 1
