SELECT * EXCLUDE (source, has_unfit_integer), has_unfit_integer FROM whole_values WHERE source = 'dump'
