SELECT departamento_nombre AS departamento,
       municipio_nombre AS municipio,
       min(servicio_nombre) AS tipo_servicio,
       sum(capacidad_cantidad)::BIGINT AS total_unidades_disponibles,
       count(DISTINCT prestador_id) AS numero_ips_reportando
FROM {{capacity_detail}}
GROUP BY 1, 2, upper(rtrim(servicio_nombre, ' '))
