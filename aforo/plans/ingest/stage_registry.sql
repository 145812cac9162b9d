SELECT ordinal AS stg_reps_id,
       record ->> 'codigoprestador' AS codigoprestador,
       record ->> 'nombreprestador' AS nombreprestador,
       record ->> 'codigohabilitacionsede' AS codigohabilitacionsede,
       record ->> 'nombresede' AS nombresede,
       record ->> 'tipoid' AS tipoid,
       record ->> 'numeroidentificacion' AS numeroidentificacion,
       record ->> 'naturalezajuridica' AS naturalezajuridica,
       record ->> 'ese' AS ese,
       record ->> 'municipio_prestador' AS municipio_prestador,
       record ->> 'departamentoprestadordesc' AS departamentoprestadordesc,
       record ->> 'municipioprestadordesc' AS municipioprestadordesc,
       record ->> 'direccionprestador' AS direccionprestador,
       record ->> 'email_prestador' AS email_prestador,
       record ->> 'telefonoprestador' AS telefonoprestador,
       record ->> 'municipiosede' AS municipiosede,
       record ->> 'departamentodededesc' AS departamentodededesc,
       record ->> 'municipiosededesc' AS municipiosededesc,
       record ->> 'direcci_nsede' AS direcci_nsede,
       record ->> 'email_sede' AS email_sede,
       record ->> 't_lefonosede' AS t_lefonosede,
       record ->> 'claseprestador' AS claseprestador,
       record ->> 'fecha_corte_reps' AS fecha_corte_reps,
       TIMESTAMP '2026-03-01' AS fecha_carga
FROM {{delivered_records}}
WHERE dataset = 'reps'
