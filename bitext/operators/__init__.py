"""DataFrame -> DataFrame operators of corpus preparation and analysis."""
