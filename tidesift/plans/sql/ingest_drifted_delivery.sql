SELECT table_name, missing_columns, (SELECT count(*) FROM later WHERE NOT located) AS rows_dropped,
    (SELECT count(*) FROM later WHERE loadable AND missing_columns = '') AS rows_loaded,
    (SELECT count(*) FROM later WHERE located AND (faulty OR missing_columns <> '')) AS rows_quarantined
FROM (
    SELECT table_name,
        coalesce(string_agg(column_name, ',' ORDER BY ordinal_position, column_name) FILTER (column_type IS NULL), '')
            AS missing_columns
    FROM catalog_columns LEFT JOIN later_columns USING (column_name)
    WHERE table_name IN ('occurrence_licensed', 'occurrence_taxa')
    GROUP BY table_name
)
