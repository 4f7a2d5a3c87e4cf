SELECT * FROM series
