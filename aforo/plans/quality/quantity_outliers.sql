WITH centred AS (
    SELECT stg_ciips_id,
           clean_nom_grupo_capacidad AS grupo,
           clean_nom_descripcion_capacidad AS servicio,
           capacidad_cantidad AS cantidad,
           quantile_disc(cantidad, 0.5) OVER (PARTITION BY grupo, servicio) AS mediana
    FROM {{cleaned_capacity}}
    WHERE es_numerica
)
SELECT *,
       quantile_disc(abs(cantidad::BIGINT - mediana), 0.5) OVER (PARTITION BY grupo, servicio) AS desviacion
FROM centred
QUALIFY abs(cantidad::BIGINT - mediana) > 10 * greatest(desviacion, 1)
