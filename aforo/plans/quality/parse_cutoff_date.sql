WITH texts AS (
    SELECT stg_ciips_id, fecha_corte,
           regexp_replace(
               regexp_replace(replace(fecha_corte, 'Fecha corte REPS: ', ''),
                              '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
               ' +', ' ', 'g') AS bare
    FROM stg_ciips_capacidad_instalada
), dates AS (
    SELECT *,
           CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?)?')
                THEN try_strptime(left(bare, 10), '%Y-%m-%d')
                WHEN regexp_full_match(bare, '(?i)[a-z]{3} \d\d? \d{4} \d\d?:\d\d[ap]m')
                THEN try_strptime(bare, '%b %d %Y %I:%M%p')
                WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}')
                THEN coalesce(try_strptime(bare, '%m/%d/%Y'), try_strptime(bare, '%d/%m/%Y'))
           END::DATE AS parsed
    FROM texts
)
SELECT stg_ciips_id,
       if(year(parsed) > 0, parsed, NULL) AS fecha_corte_capacidad,
       fecha_corte IS NOT NULL AND fecha_corte_capacidad IS NULL AS ilegible
FROM dates
