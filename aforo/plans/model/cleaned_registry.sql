-- The registry, with a clean_ copy of each hand-typed column and its padded codes.
SELECT *,
       regexp_replace(
           upper(COLUMNS('^(numeroidentificacion|nombreprestador|claseprestador|naturalezajuridica|.*ededesc)$')),
           '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS 'clean_\0',
       repeat('0', 5 - length(municipiosede)) || municipiosede AS padded_municipality,
       left(padded_municipality, 2) AS department
FROM stg_reps_prestadores
