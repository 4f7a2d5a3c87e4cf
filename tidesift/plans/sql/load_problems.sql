SELECT * FROM archive_verdicts WHERE verdict NOT IN ('loaded', 'quarantined')
