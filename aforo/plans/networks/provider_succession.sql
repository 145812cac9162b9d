WITH RECURSIVE holders AS (
    SELECT snapshot, extract_date, codigohabilitacionsede AS site, numeroidentificacion AS nit
    FROM {{registry_snapshots}}
    WHERE site IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot, site ORDER BY extract_row_id) = 1 AND nit IS NOT NULL
), retired AS (
    SELECT nit, max(extract_date) AS extract_date FROM holders GROUP BY nit
    HAVING max(extract_date) < '2026-03-01'
), successors AS (
    SELECT retired.nit, heir.nit AS successor
    FROM retired
    JOIN holders AS held USING (nit, extract_date)
    JOIN holders AS heir ON heir.site = held.site AND heir.snapshot = held.snapshot + 1
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY retired.nit ORDER BY count(*) DESC, heir.nit) = 1
), walk AS (
    SELECT nit, nit AS reached, 0 AS hops FROM retired
    UNION ALL
    SELECT walk.nit, successor, hops + 1 FROM walk JOIN successors ON successors.nit = walk.reached
)
SELECT nit AS nit_prestador, extract_date AS ultimo_extracto, successor AS sucesor,
       reached AS nit_final, hops AS saltos, reached NOT IN (SELECT nit FROM retired) AS vigente
FROM retired JOIN walk USING (nit) LEFT JOIN successors USING (nit)
QUALIFY hops = max(hops) OVER (PARTITION BY nit)
