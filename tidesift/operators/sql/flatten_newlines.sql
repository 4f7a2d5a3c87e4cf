SELECT * EXCLUDE (source, license, has_nul) FROM texts WHERE source = 'dump'
