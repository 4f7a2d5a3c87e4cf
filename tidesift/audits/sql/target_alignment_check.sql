WITH wanted AS (
    SELECT *, unnest([
        {'source': 'dump', 'delivered': (SELECT list(column_name) FROM dump_columns)},
        {'source': 'update', 'delivered': (SELECT list(column_name) FROM later_columns)}
    ], max_depth := 2)
    FROM catalog_columns
)
SELECT source, table_name, string_agg(column_name, ',' ORDER BY ordinal_position, column_name) AS target_columns,
    coalesce(string_agg(column_name, ',' ORDER BY ordinal_position, column_name) FILTER (column_name NOT IN delivered),
        '')
        AS missing_columns,
    (len(delivered) - count(*) FILTER (column_name IN delivered))::INT AS n_dropped,
    bool_and(column_name IN delivered) AS aligned
FROM wanted
GROUP BY source, table_name, delivered
