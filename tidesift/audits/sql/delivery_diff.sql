WITH newest AS (
    SELECT source, record_id, coalesce(modified, '-infinity') AS modified, aphiaid, individualCount,
        IF(isnan(decimalLatitude), NULL, decimalLatitude) AS latitude,
        IF(isnan(decimalLongitude), NULL, decimalLongitude) AS longitude,
        nullif(occurrenceRemarks, '') AS remarks, nullif(scientificName, '') AS name
    FROM records
    QUALIFY row_number() OVER (PARTITION BY source, record_id ORDER BY records.modified DESC NULLS LAST,
        row_seq DESC) = 1
),
compared AS (
    SELECT record_id, old.source IS NULL AS is_new, new.modified < old.modified AS is_older, concat_ws(',',
        IF(old.aphiaid IS DISTINCT FROM new.aphiaid, 'aphiaid', NULL),
        IF(old.latitude IS DISTINCT FROM new.latitude, 'decimalLatitude', NULL),
        IF(old.longitude IS DISTINCT FROM new.longitude, 'decimalLongitude', NULL),
        IF(old.individualCount IS DISTINCT FROM new.individualCount, 'individualCount', NULL),
        IF(old.remarks IS DISTINCT FROM new.remarks, 'occurrenceRemarks', NULL),
        IF(old.name IS DISTINCT FROM new.name, 'scientificName', NULL)
    ) AS differing
    FROM (FROM newest WHERE source = 'update') AS new
    LEFT JOIN (FROM newest WHERE source = 'dump') AS old USING (record_id)
)
SELECT record_id,
    CASE WHEN is_new THEN 'new' WHEN differing = '' THEN 'unchanged' WHEN is_older
    THEN 'stale' ELSE 'changed' END AS change,
    IF(is_new, NULL, differing) AS changed_columns
FROM compared
