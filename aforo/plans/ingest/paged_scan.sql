SELECT * EXCLUDE (record),
       len(list_filter(json_type(record, '$.*'), lambda kind: kind <> 'NULL'))::INTEGER AS field_count,
       if(dataset = 'reps', record ->> 'numeroidentificacion', record ->> 'nit_ips') AS nit
FROM {{delivered_records}}
