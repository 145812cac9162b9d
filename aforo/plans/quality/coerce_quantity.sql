SELECT stg_ciips_id,
       if(es_numerica, trunc(try_cast(bare AS DOUBLE)), 0)::INTEGER AS capacidad_cantidad,
       es_numerica
FROM (
    SELECT stg_ciips_id,
           regexp_replace(num_cantidad_capacidad_instalada, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS bare,
           coalesce(regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false) AS es_numerica
    FROM stg_ciips_capacidad_instalada
)
