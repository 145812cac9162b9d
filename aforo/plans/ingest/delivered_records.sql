-- The records of complete downloads, in source order.
SELECT dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY download_id, page_offset, place) AS ordinal,
       download_id,
       page_offset + place AS source_offset,
       record
FROM (SELECT *, unnest(records) AS record, unnest(range(len(records))) AS place FROM {{answered_pages}})
JOIN {{download_audit}} USING (dataset, download_id)
WHERE estado = 'COMPLETA'
