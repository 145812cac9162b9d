SELECT tabla, columna, count(cell) AS no_nulos, count(DISTINCT cell) AS distintos
FROM {{source_cells}}
GROUP BY ALL
