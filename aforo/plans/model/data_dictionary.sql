SELECT type_desc AS tipo_objeto,
       object_schema || '.' || object_name AS tabla_vista,
       column_id,
       field_name AS nombre_campo,
       concat(type_name,
              '(' || if(max_length = -1 AND bytes > 0, 'MAX', (max_length // bytes)::VARCHAR) || ')',
              if(type_name IN ('decimal', 'numeric'), format('({},{})', num_precision, num_scale), '')
       ) AS tipo_dato,
       is_nullable::INTEGER AS permite_nulos,
       is_identity::INTEGER AS es_identity,
       coalesce(list_contains(kinds, 'PK'), false)::INTEGER AS es_pk,
       coalesce(list_contains(kinds, 'FK'), false)::INTEGER AS es_fk,
       property_value AS descripcion
FROM catalog_columns
LEFT JOIN (VALUES ('varchar', 1), ('char', 1), ('varbinary', 1), ('nvarchar', 2), ('nchar', 2))
    AS sized (type_name, bytes) USING (type_name)
LEFT JOIN (SELECT object_id, column_id, list(key_kind) AS kinds FROM catalog_keys GROUP BY ALL)
    USING (object_id, column_id)
LEFT JOIN (SELECT * FROM catalog_properties WHERE property_name = 'MS_Description')
    USING (object_id, column_id)
WHERE object_schema = 'core' AND object_type IN ('U', 'V')
ORDER BY 2, 3
