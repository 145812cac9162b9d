SELECT department AS departamento_codigo, atributo,
       count(*) FILTER (same) AS iguales,
       count(*) FILTER (NOT same) AS distintos,
       count(*) FILTER (same IS NULL) AS sin_dato
FROM (
    SELECT department,
           unnest(['nit', 'nombre', 'naturaleza', 'municipio']) AS atributo,
           unnest([clean_nit_ips = clean_numeroidentificacion,
                   clean_nombre_prestador = clean_nombreprestador,
                   clean_naturaleza = clean_naturalezajuridica,
                   clean_municipio = clean_municipiosededesc]) AS same
    FROM {{cleaned_capacity}}
    JOIN {{registered_sites}} ON c_digo_sede = codigohabilitacionsede
)
GROUP BY ALL
