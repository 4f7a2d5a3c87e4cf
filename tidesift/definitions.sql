WITH
-- One row per cell of a whole-number column, in both deliveries.
raw_number_cells AS (
    UNPIVOT (
        SELECT 'dump' AS source, row_seq,
            {'type': typeof(COLUMNS(* EXCLUDE row_seq)), 'text': COLUMNS(* EXCLUDE row_seq)::VARCHAR}
        FROM (SELECT row_seq, COLUMNS('^([a-z]+id|year|month|day|individualCount)$') FROM occurrences)
        UNION ALL BY NAME
        SELECT 'update' AS source, row_seq,
            {'type': typeof(COLUMNS(* EXCLUDE row_seq)), 'text': COLUMNS(* EXCLUDE row_seq)::VARCHAR}
        FROM (SELECT row_seq, COLUMNS('^([a-z]+id|year|month|day|individualCount)$') FROM occurrence_updates)
    ) ON COLUMNS(* EXCLUDE (source, row_seq)) INTO NAME column_name VALUE cell
),
number_cells AS (
    SELECT source, row_seq, column_name, cell.text AS text,
        TRY_CAST(cell.text AS DOUBLE) AS rough,
        CASE WHEN cell.type = 'VARCHAR' THEN TRY_CAST(cell.text AS DECIMAL(38, 18)) END AS fine,
        CASE
            WHEN cell.text IS NULL OR (cell.type <> 'VARCHAR' AND isnan(rough)) THEN 'missing'
            WHEN cell.type <> 'VARCHAR'
                THEN IF(rough = floor(rough) AND rough >= -pow(2, 63) AND rough < pow(2, 63), 'whole', 'unfit')
            WHEN NOT regexp_full_match(cell.text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN 'junk'
            WHEN fine = TRY_CAST(fine AS BIGINT) AND (fine = 0) = (rough = 0) THEN 'whole'
            ELSE 'unfit'
        END AS state,
        CASE WHEN state = 'whole' THEN coalesce(TRY_CAST(fine AS BIGINT), TRY_CAST(rough AS BIGINT)) END AS whole
    FROM raw_number_cells
),
whole_values AS (
    PIVOT (SELECT *, bool_or(state = 'unfit') OVER (PARTITION BY source, row_seq) AS has_unfit_integer
        FROM number_cells)
    ON column_name IN (
        'aphiaid', 'kingdomid', 'phylumid', 'subphylumid', 'superclassid', 'classid', 'subclassid', 'superorderid',
        'orderid', 'suborderid', 'infraorderid', 'subsectionid', 'superfamilyid', 'familyid', 'subfamilyid', 'genusid',
        'speciesid', 'year', 'month', 'day', 'individualCount'
    )
    USING max(whole) GROUP BY source, row_seq, has_unfit_integer
),
delivered AS (
    SELECT 'dump' AS source, * FROM occurrences
    UNION ALL BY NAME
    SELECT 'update' AS source,
        * REPLACE (CASE WHEN regexp_full_match(geometry, '([0-9a-fA-F]{2})+') THEN unhex(geometry) END AS geometry)
    FROM occurrence_updates
),
raw_texts AS (
    SELECT source, row_seq, occurrenceID, catalogNumber, scientificName, eventDate, basisOfRecord, locality,
        occurrenceRemarks, lifeStage, typeStatus, fieldNotes, license
    FROM delivered
),
texts AS (
    SELECT source, row_seq, translate(COLUMNS(* EXCLUDE (source, row_seq)), chr(13) || chr(10), '  '),
        contains(concat(*COLUMNS(* EXCLUDE (source, row_seq))), chr(0)) AS has_nul
    FROM raw_texts
),
-- Every row of both deliveries with its values repaired, and what a load would think of it.
records AS (
    SELECT *, has_unfit_integer OR has_nul AS faulty, located AND NOT (has_unfit_integer OR has_nul) AS loadable,
        CASE WHEN has_unfit_integer THEN 'unfit_integer' WHEN has_nul THEN 'nul_character' END AS reject_reason
    FROM (
        SELECT source, row_seq, record_id, dataset_id, decimalLatitude, decimalLongitude, depth, sst, absence, modified,
            verbatimLabel, keywords, measurement, shoredistance, try(st_astext(st_geomfromwkb(geometry))) AS geometry,
            coalesce(NOT isnan(decimalLatitude) AND NOT isnan(decimalLongitude), false) AS located
        FROM delivered
    )
    JOIN whole_values USING (source, row_seq)
    JOIN texts USING (source, row_seq)
),
places AS (
    SELECT row_seq, row_number() OVER (ORDER BY row_seq) - 1 AS place, place // 10000 AS chunk_id FROM occurrences
),
dump AS (
    SELECT *, bool_or(located AND faulty) OVER (PARTITION BY chunk_id) AS chunk_fails
    FROM records JOIN places USING (row_seq)
    WHERE source = 'dump'
),
later AS (SELECT * FROM records WHERE source = 'update'),
-- Every row of the archive delivery with the values that a target or a quarantine should hold for it.
archive AS (
    SELECT row_seq, record_id, dataset_id,
        nullif(translate(scientificName, chr(13) || chr(10) || chr(0), '  '), '') AS scientificName, aphiaid,
        decimalLatitude, decimalLongitude, try(st_astext(st_geomfromwkb(geometry))) AS geometry, whole_year AS year,
        individualCount, nullif(translate(locality, chr(13) || chr(10) || chr(0), '  '), '') AS locality,
        IF(isnan(depth), NULL, depth) AS depth, (row_number() OVER (ORDER BY row_seq) - 1) // 10000 AS chunk_id,
        coalesce(NOT isnan(decimalLatitude) AND NOT isnan(decimalLongitude), false) AS located,
        has_nul OR coalesce(is_numeral AND whole_year IS NULL, false) AS faulty
    FROM (
        SELECT *, contains(concat(scientificName, locality), chr(0)) AS has_nul,
            regexp_full_match(year, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_numeral,
            TRY_CAST(year AS DECIMAL(38, 18)) AS fine,
            IF(is_numeral AND fine = TRY_CAST(fine AS BIGINT) AND (fine = 0) = (TRY_CAST(year AS DOUBLE) = 0),
                TRY_CAST(fine AS BIGINT), NULL) AS whole_year
        FROM archive_delivery
    )
),
archive_verdicts AS (
    SELECT row_seq, coalesce(any_value(expected.dataset_id), min(stored.dataset_id)) AS dataset_id,
        CASE
            WHEN any_value(faulty) IS NULL THEN 'unexpected'
            WHEN count(place) = 0 THEN 'missing'
            WHEN count(place) > 1 THEN 'repeated'
            WHEN bool_or(faulty AND place = 'loaded') THEN 'misplaced'
            WHEN bool_or(expected.cells IS DISTINCT FROM stored.cells) THEN 'altered'
            ELSE any_value(place)
        END AS verdict
    FROM (
        SELECT row_seq, dataset_id, faulty, struct_pack(*COLUMNS(* EXCLUDE (chunk_id, located, faulty))) AS cells
        FROM archive WHERE located
    ) AS expected
    FULL JOIN (
        SELECT row_seq, dataset_id, 'loaded' AS place, struct_pack(*COLUMNS(*)) AS cells FROM archive_target
        UNION ALL
        SELECT row_seq, dataset_id, 'quarantined', struct_pack(*COLUMNS(*)) FROM archive_quarantine
    ) AS stored USING (row_seq)
    GROUP BY row_seq
),
dump_columns AS (
    SELECT column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE SELECT * FROM occurrences)
),
later_columns AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM occurrence_updates)),
-- One row per cell of the dump, saying whether it is missing.
dump_cells AS (
    UNPIVOT (
        SELECT row_seq AS of_row, dataset_id AS of_dataset,
            COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) IN ('DOUBLE', 'FLOAT') AND COLUMNS(*)::VARCHAR IN ('nan', '-nan'))
        FROM occurrences
    ) ON COLUMNS(* EXCLUDE (of_row, of_dataset)) INTO NAME column_name VALUE missing
),
dump_profile AS (
    SELECT column_name, count(missing) AS n_rows, count(*) FILTER (missing) AS n_missing,
        n_missing / nullif(n_rows, 0) AS null_ratio, 100 * n_missing > 95 * n_rows AS is_sparse
    FROM dump_columns LEFT JOIN dump_cells USING (column_name)
    GROUP BY column_name
),
pruned_columns AS (
    SELECT * FROM dump_profile WHERE is_sparse AND column_name NOT IN ('decimalLatitude', 'decimalLongitude')
),
log AS (
    SELECT *, coalesce(rows_per_second > 0 AND NOT isnan(rows_per_second), false) AS has_rate,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS logged_at
    FROM metrics_log
),
numbered_log AS (SELECT *, row_number() OVER (ORDER BY logged_at NULLS LAST, seq) - 1 AS batch_number FROM log),
series AS (
    SELECT seq, batch_number, logged_at, rows_per_second,
        avg(rows_per_second) OVER (ORDER BY batch_number ROWS 9 PRECEDING) AS smoothed_throughput,
        IF(isnan(cpu_usage), NULL, cpu_usage) AS cpu_usage, IF(isnan(memory_mb), NULL, memory_mb) AS memory_mb,
        IF(isnan(processing_time), NULL, processing_time) AS processing_time
    FROM numbered_log
    WHERE has_rate
),
readings AS (
    SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS micros, micros / 1e6 AS seconds,
        IF(outcome = 'loaded', coalesce(rows_processed, 0), 0) AS rows_added
    FROM chunk_readings
)
