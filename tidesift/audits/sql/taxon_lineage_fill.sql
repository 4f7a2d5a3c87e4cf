WITH RECURSIVE lineages AS (
    SELECT row_seq, [speciesid, genusid, familyid, orderid, classid, phylumid, kingdomid] AS given FROM dump
),
usual AS (
    SELECT rank_no, given[rank_no] AS child, given[rank_no + 1] AS parent
    FROM (SELECT given, unnest(range(1, 7)) AS rank_no FROM lineages)
    WHERE child IS NOT NULL AND parent IS NOT NULL
    GROUP BY rank_no, child, parent
    QUALIFY row_number() OVER (PARTITION BY rank_no, child ORDER BY count(*) DESC, parent) = 1
),
climb AS (
    SELECT row_seq, given, given[:1] AS ids FROM lineages
    UNION ALL
    SELECT row_seq, given, ids || [coalesce(given[len(ids) + 1], parent)]
    FROM climb LEFT JOIN usual ON rank_no = len(ids) AND child = ids[-1]
    WHERE len(ids) < 7
)
SELECT row_seq, ids[2] AS genusid, ids[3] AS familyid, ids[4] AS orderid, ids[5] AS classid, ids[6] AS phylumid,
    ids[7] AS kingdomid, (list_count(ids) - list_count(given))::INT AS n_filled
FROM climb
WHERE len(ids) = 7 AND n_filled > 0
