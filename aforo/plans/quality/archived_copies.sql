-- The archived rejects, with their copy as JSON where it is a whole object.
SELECT * EXCLUDE (parsed), if(json_type(parsed) = 'OBJECT', parsed, NULL) AS copy
FROM (SELECT *, if(json_valid(registro_crudo), registro_crudo, NULL)::JSON AS parsed FROM reject_archive)
