WITH lines AS (
    SELECT departamento, grupo, count(*)::INTEGER AS meses,
           regr_slope(unidades, date_diff('month', DATE '2025-02-01', fin_mes)) AS slope,
           regr_intercept(unidades, date_diff('month', DATE '2025-02-01', fin_mes)) AS intercept,
           unnest([13, 14, 15]) AS number,
           unnest([DATE '2026-03-31', DATE '2026-04-30', DATE '2026-05-31']) AS target
    FROM {{monthly_capacity}}
    WHERE fin_mes >= '2025-03-01'
    GROUP BY departamento, grupo
    HAVING count(*) >= 3
)
SELECT departamento, grupo, target AS fin_mes, meses,
       if(intercept + slope * number < 0.001, 0, intercept + slope * number) AS pronostico
FROM lines
