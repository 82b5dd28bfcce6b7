"""DataFrame -> DataFrame operators of the trip-generation jobs."""
