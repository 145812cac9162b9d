SELECT numeroidentificacion AS nit_prestador,
       count(*) AS registros,
       count(DISTINCT clean_nombreprestador) AS nombres,
       count(DISTINCT clean_claseprestador) AS clases,
       count(DISTINCT clean_naturalezajuridica) AS naturalezas,
       count(DISTINCT padded_municipality) AS municipios
FROM {{cleaned_registry}}
GROUP BY 1
HAVING greatest(nombres, clases, naturalezas, municipios) > 1
