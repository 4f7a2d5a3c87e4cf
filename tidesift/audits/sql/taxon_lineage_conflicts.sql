WITH links AS (
    SELECT unnest(['species', 'genus', 'family', 'order', 'class', 'phylum']) AS taxon_rank,
        unnest([speciesid, genusid, familyid, orderid, classid, phylumid]) AS taxon_id,
        unnest([genusid, familyid, orderid, classid, phylumid, kingdomid]) AS parent_id
    FROM dump
)
SELECT taxon_rank, taxon_id, count(*) AS n_parents, first(parent_id ORDER BY votes DESC, parent_id) AS usual_parent_id,
    sum(votes)::BIGINT AS n_rows, n_rows - max(votes) AS n_dissenting
FROM (SELECT *, count(*) AS votes FROM links WHERE taxon_id IS NOT NULL AND parent_id IS NOT NULL GROUP BY ALL)
GROUP BY taxon_rank, taxon_id
HAVING n_parents > 1
