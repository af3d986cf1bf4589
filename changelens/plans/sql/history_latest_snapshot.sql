-- Distinct rows of the most recent emission.
SELECT DISTINCT type, count, load_dttm
FROM type_count_history
WHERE load_dttm = (SELECT max(load_dttm) FROM type_count_history)
