SELECT ordinal AS stg_ciips_id,
       record ->> 'departamento' AS departamento,
       record ->> 'municipio' AS municipio,
       record ->> 'c_digo_prestador' AS c_digo_prestador,
       record ->> 'nombre_prestador' AS nombre_prestador,
       record ->> 'nit_ips' AS nit_ips,
       record ->> 'num_digito_verificion' AS num_digito_verificion,
       record ->> 'naturaleza' AS naturaleza,
       record ->> 'c_digo_sede' AS c_digo_sede,
       record ->> 'n_mero_sede' AS n_mero_sede,
       record ->> 'nom_sede_ips' AS nom_sede_ips,
       record ->> 'gerente' AS gerente,
       record ->> 'direcci_n' AS direcci_n,
       record ->> 'email' AS email,
       record ->> 'tel_fono' AS tel_fono,
       record ->> 'nom_grupo_capacidad' AS nom_grupo_capacidad,
       record ->> 'nom_descripcion_capacidad' AS nom_descripcion_capacidad,
       record ->> 'num_cantidad_capacidad_instalada' AS num_cantidad_capacidad_instalada,
       record ->> 'fecha_corte' AS fecha_corte,
       record ->> 'fuente' AS fuente,
       record ->> 'num_nivel_atencion' AS num_nivel_atencion,
       TIMESTAMP '2026-03-01' AS fecha_carga
FROM {{delivered_records}}
WHERE dataset = 'ciips'
