SELECT clean_nom_grupo_capacidad AS grupo, clean_nom_descripcion_capacidad AS servicio,
       list(capacidad_cantidad ORDER BY capacidad_cantidad) AS quantities
FROM {{cleaned_capacity}}
WHERE es_numerica
GROUP BY ALL
