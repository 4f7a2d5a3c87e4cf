WITH later_profile AS (
    UNPIVOT (
        SELECT [avg((COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR = 'nan'))::INT)]
        FROM occurrence_updates
    ) ON COLUMNS(*) INTO NAME column_name VALUE ratio
),
sides AS (
    SELECT 'dump' AS source, column_name, column_type, null_ratio
    FROM dump_columns JOIN dump_profile USING (column_name)
    UNION ALL
    SELECT 'update', column_name, column_type, ratio[1] FROM later_columns JOIN later_profile USING (column_name)
),
typed AS (
    SELECT *, coalesce(
        MAP {'VARCHAR': 'string', 'VARCHAR[]': 'array', 'BLOB': 'binary', 'INTEGER': 'int',
            'TIMESTAMP': 'timestamp_ntz'}[
            column_type
        ],
        lower(regexp_extract(column_type, '\w+'))
    ) AS type
    FROM sides
)
SELECT column_name, max(type) FILTER (source = 'dump') AS dump_type, max(type)
    FILTER (source = 'update') AS update_type,
    CASE
        WHEN dump_type IS NULL THEN 'added'
        WHEN update_type IS NULL THEN 'removed'
        ELSE IF(dump_type = update_type, 'same', 'retyped')
    END AS change,
    max(null_ratio) FILTER (source = 'dump') AS dump_null_ratio,
    max(null_ratio) FILTER (source = 'update') AS update_null_ratio
FROM typed
GROUP BY column_name
