SELECT * FROM occurrence_updates
