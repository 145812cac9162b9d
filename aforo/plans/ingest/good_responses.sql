-- The responses with status 200 whose body is an array of objects, with those as a list.
SELECT *
FROM (
    SELECT *, json_extract(body, '$[*]') AS records
    FROM (SELECT *, if(json_valid(response_body), response_body, NULL) AS body FROM api_responses)
    WHERE http_status = 200 AND json_type(body) = 'ARRAY'
)
WHERE len(list_filter(records, lambda record: coalesce(json_type(record), '') <> 'OBJECT')) = 0
