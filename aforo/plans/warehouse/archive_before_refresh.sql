SELECT 'reps_extracts' AS tabla, extract_row_id AS fila_id, extract_date AS fecha,
       codigohabilitacionsede AS asunto, numeroidentificacion AS detalle
FROM reps_extracts
UNION ALL
SELECT 'reps_extracts',
       (SELECT coalesce(max(extract_row_id), 0) FROM reps_extracts) + row_number() OVER (ORDER BY stg_reps_id),
       DATE '2026-03-01', codigohabilitacionsede, numeroidentificacion
FROM stg_reps_prestadores
UNION ALL
SELECT 'reject_archive', rechazo_id, fecha_rechazo::DATE, motivo_rechazo, registro_crudo
FROM reject_archive
UNION ALL
SELECT 'reject_archive', (SELECT coalesce(max(rechazo_id), 0) FROM reject_archive) + rechazo_id,
       fecha_rechazo::DATE, motivo_rechazo, registro_crudo
FROM {{quarantine_rejects}}
