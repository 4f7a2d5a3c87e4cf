SELECT dataset_id,
    CASE
        WHEN NOT located THEN 'missing'
        WHEN abs(decimalLatitude) > 90 AND abs(decimalLatitude) <= 180 AND abs(decimalLongitude) <= 90
            THEN 'likely_swapped'
        WHEN abs(decimalLatitude) > 90 OR abs(decimalLongitude) > 180 THEN 'out_of_range'
        WHEN decimalLatitude = 0 AND decimalLongitude = 0 THEN 'zero'
        ELSE 'valid'
    END AS verdict,
    count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY dataset_id) AS share, min(row_seq) AS first_row_seq
FROM dump
GROUP BY dataset_id, verdict
