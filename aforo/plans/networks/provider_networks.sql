WITH RECURSIVE contacts AS (
    SELECT DISTINCT nit, unnest([if(contains(email, '@'), email, NULL), if(length(phone) >= 7, phone, NULL)]) AS contact
    FROM (
        SELECT numeroidentificacion AS nit,
               regexp_replace(lower(email_prestador), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS email,
               regexp_replace(telefonoprestador, '[^0-9]', '', 'g') AS phone
        FROM stg_reps_prestadores
        WHERE numeroidentificacion <> ''
    )
), reach AS (
    SELECT DISTINCT nit, nit AS other FROM contacts
    UNION
    SELECT reach.nit, theirs.nit
    FROM reach
    JOIN contacts AS ours ON ours.nit = reach.other
    JOIN contacts AS theirs ON theirs.contact = ours.contact
)
SELECT nit AS nit_prestador, min(other) AS red, count(*) AS miembros FROM reach GROUP BY nit
