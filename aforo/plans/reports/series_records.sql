-- The capacity records that name a site, a service and a cut-off.
SELECT c_digo_sede AS sede, clean_nom_grupo_capacidad AS grupo,
       clean_nom_descripcion_capacidad AS servicio, stg_ciips_id,
       fecha_corte_capacidad AS fecha_corte, capacidad_cantidad AS cantidad, nit_ips AS nit,
       clean_departamento AS departamento, clean_municipio AS municipio,
       clean_naturaleza AS naturaleza, es_numerica
FROM {{cleaned_capacity}}
WHERE sede IS NOT NULL AND grupo IS NOT NULL AND servicio IS NOT NULL
  AND fecha_corte_capacidad IS NOT NULL
