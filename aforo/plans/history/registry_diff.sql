SELECT codigohabilitacionsede,
       CASE WHEN was.stg_reps_id IS NULL THEN 'ALTA' WHEN now.stg_reps_id IS NULL THEN 'BAJA'
            ELSE 'MODIFICACION' END AS cambio,
       CASE WHEN cambio = 'MODIFICACION' THEN concat_ws(',',
           if(was.numeroidentificacion IS DISTINCT FROM now.numeroidentificacion, 'numeroidentificacion', NULL),
           if(was.clean_nombreprestador IS DISTINCT FROM now.clean_nombreprestador, 'nombreprestador', NULL),
           if(was.clean_claseprestador IS DISTINCT FROM now.clean_claseprestador, 'claseprestador', NULL),
           if(was.clean_naturalezajuridica IS DISTINCT FROM now.clean_naturalezajuridica,
              'naturalezajuridica', NULL),
           if(was.padded_municipality IS DISTINCT FROM now.padded_municipality, 'municipiosede', NULL))
       END AS campos,
       was.numeroidentificacion AS nit_anterior,
       now.numeroidentificacion AS nit_actual
FROM (WITH stg_reps_prestadores AS {{last_extract}} SELECT * FROM {{registered_sites}}) AS was
FULL JOIN {{registered_sites}} AS now USING (codigohabilitacionsede)
WHERE campos IS DISTINCT FROM ''
