WITH weighted AS (
    SELECT nit_ips, num_digito_verificion, count(*) AS registros,
           CASE WHEN regexp_full_match(nit_ips, '[0-9]{1,15}') THEN list_sum(list_transform(
               string_split(reverse(nit_ips), ''),
               lambda digit, place: try_cast(digit AS INTEGER)
                   * [3, 7, 13, 17, 19, 23, 29, 37, 41, 43, 47, 53, 59, 67, 71][place])) % 11
           END AS rest
    FROM stg_ciips_capacidad_instalada
    GROUP BY 1, 2
)
SELECT * EXCLUDE (rest),
       if(rest < 2, rest, 11 - rest)::INTEGER AS esperado,
       CASE WHEN esperado IS NULL THEN 'NIT_MAL_FORMADO'
            WHEN coalesce(num_digito_verificion, '') = '' THEN 'SIN_DIGITO'
            WHEN num_digito_verificion = esperado::VARCHAR THEN 'VALIDO'
            ELSE 'INVALIDO' END AS estado
FROM weighted
