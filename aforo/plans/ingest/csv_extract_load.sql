WITH lines AS (
    SELECT DISTINCT file_id, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){20}') AS valida,
           CASE WHEN valida THEN list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: nullif(replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), ''))
           END AS fields
    FROM ciips_csv_lines
    WHERE line_no > 1 AND line_text <> ''
)
SELECT file_id, line_no, valida,
       fields[1] AS departamento,
       fields[2] AS municipio,
       fields[3] AS c_digo_prestador,
       fields[4] AS nombre_prestador,
       fields[5] AS nit_ips,
       fields[6] AS num_digito_verificion,
       fields[7] AS naturaleza,
       fields[8] AS c_digo_sede,
       fields[9] AS n_mero_sede,
       fields[10] AS nom_sede_ips,
       fields[11] AS gerente,
       fields[12] AS direcci_n,
       fields[13] AS email,
       fields[14] AS tel_fono,
       fields[15] AS nom_grupo_capacidad,
       fields[16] AS nom_descripcion_capacidad,
       fields[17] AS num_cantidad_capacidad_instalada,
       fields[18] AS fecha_corte,
       fields[19] AS fuente,
       fields[20] AS num_nivel_atencion
FROM lines
