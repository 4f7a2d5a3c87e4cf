SELECT level, IF(level >= 1, kingdomid, NULL) AS kingdomid, IF(level >= 2, phylumid, NULL) AS phylumid,
    IF(level >= 3, classid, NULL) AS classid, IF(level >= 4, orderid, NULL) AS orderid,
    IF(level >= 5, familyid, NULL) AS familyid,
    count(*) AS n_rows, count(DISTINCT speciesid) AS n_species, count(DISTINCT dataset_id) AS n_datasets
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS level FROM dump WHERE located)
GROUP BY ALL
