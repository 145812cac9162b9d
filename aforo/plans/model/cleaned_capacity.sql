-- The capacity records, with a clean_ copy of each hand-typed column, the cut-off and the quantity.
SELECT *,
       regexp_replace(
           upper(COLUMNS('^(departamento|municipio|naturaleza|nombre_prestador|nit_ips|nom_.*_capacidad)$')),
           '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS 'clean_\0'
FROM stg_ciips_capacidad_instalada
JOIN {{parse_cutoff_date}} USING (stg_ciips_id)
JOIN {{coerce_quantity}} USING (stg_ciips_id)
