-- The latest extract, in the shape of the registry.
SELECT extract_row_id AS stg_reps_id, * FROM reps_extracts
WHERE extract_date = (SELECT max(extract_date) FROM reps_extracts)
