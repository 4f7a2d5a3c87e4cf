WITH split AS (
    SELECT file_name, line_no, [
        nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM failed_chunk_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
),
named AS (
    SELECT file_name, line.line_no, [
        'record_id', 'dataset_id', 'scientificName', 'aphiaid', 'decimalLatitude', 'decimalLongitude',
        'individualCount', 'locality', 'geometry'
    ] AS wanted,
    [line.fields[list_position(header.fields, name)] FOR name IN wanted] AS texts
    FROM split AS line JOIN split AS header USING (file_name)
    WHERE header.line_no = 0 AND line.line_no > 0
        AND len(line.fields) = len(header.fields) AND list_has_all(header.fields, wanted)
),
numerals AS (
    SELECT *, [
        IF(regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'), text, NULL)
        FOR text IN texts
    ] AS numbers
    FROM named
),
typed AS (
    SELECT *, numbers::DOUBLE[] AS doubles, [
        IF(TRY_CAST(n AS DECIMAL(38, 18)) % 1 = 0 AND n::DOUBLE % 1 = 0, TRY_CAST(n::DECIMAL(38, 18) AS BIGINT), NULL)
        FOR n IN numbers
    ] AS wholes
    FROM numerals
)
SELECT wholes[1] AS record_id, wholes[2] AS dataset_id, texts[3] AS scientificName, wholes[4] AS aphiaid,
    doubles[5] AS decimalLatitude, doubles[6] AS decimalLongitude, wholes[7] AS individualCount, texts[8] AS locality,
    texts[9] AS geometry
FROM typed
WHERE record_id IS NOT NULL AND isfinite(decimalLatitude) AND isfinite(decimalLongitude)
QUALIFY 1 = row_number() OVER (
    PARTITION BY record_id ORDER BY regexp_extract(file_name, '(\d{8}_\d{6})\.csv$', 1) DESC, file_name DESC,
    line_no DESC
)
