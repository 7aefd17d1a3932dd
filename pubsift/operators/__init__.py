"""DataFrame -> DataFrame operators of the screening jobs."""
