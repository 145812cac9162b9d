-- Every capacity record beside its provider, if it has one.
SELECT *
FROM {{cleaned_capacity}}
LEFT JOIN {{dim_provider}} ON nit_ips IS NOT DISTINCT FROM nit_prestador
