WITH RECURSIVE mentions AS (
    UNPIVOT (SELECT row_seq, record_id::VARCHAR AS record, occurrenceID, catalogNumber FROM occurrences)
    ON COLUMNS(* EXCLUDE row_seq) INTO NAME kind VALUE identifier
),
links AS (
    SELECT DISTINCT one.row_seq, other.row_seq AS linked
    FROM mentions AS one JOIN mentions AS other USING (kind, identifier)
    WHERE identifier <> '' AND one.row_seq <> other.row_seq
),
reached AS (
    SELECT row_seq, row_seq AS origin FROM links
    UNION
    SELECT linked, origin FROM reached JOIN links USING (row_seq) WHERE linked > origin
)
SELECT row_seq, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT dataset_id) OVER (PARTITION BY cluster_id) AS n_datasets
FROM (SELECT row_seq, min(origin) AS cluster_id FROM reached GROUP BY row_seq) JOIN occurrences USING (row_seq)
