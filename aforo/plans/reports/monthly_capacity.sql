WITH month_ends AS (
    SELECT last_day(unnest(generate_series(DATE '2024-03-01', DATE '2026-02-01', INTERVAL 1 MONTH))) AS fin_mes
), standing AS (
    SELECT * FROM month_ends JOIN {{series_reports}} ON fecha_corte BETWEEN fin_mes - 365 AND fin_mes
    QUALIFY fecha_corte = max(fecha_corte) OVER (PARTITION BY fin_mes, sede, grupo, servicio)
)
SELECT fin_mes, departamento, grupo, count(*) AS series, sum(cantidad)::BIGINT AS unidades,
       count(*) FILTER (last_day(fecha_corte) < fin_mes) AS arrastradas
FROM standing
GROUP BY ALL
