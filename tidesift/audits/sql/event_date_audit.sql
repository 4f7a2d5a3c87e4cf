SELECT dataset_id,
    CASE
        WHEN spelled IS NULL THEN 'incomplete'
        WHEN year NOT BETWEEN 1 AND 9999 OR TRY_CAST(spelled AS DATE)::VARCHAR IS DISTINCT FROM spelled
            THEN 'impossible'
        WHEN NOT regexp_matches(coalesce(eventDate, ''), '^\d{4}-\d\d-\d\d') THEN 'unchecked'
        ELSE IF(eventDate[:10] = spelled, 'agrees', 'differs')
    END AS verdict,
    count(*) AS n_rows, min(row_seq) AS first_row_seq
FROM (SELECT *, printf('%04d-%02d-%02d', year, month, day) AS spelled FROM dump)
GROUP BY dataset_id, verdict
