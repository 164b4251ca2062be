"""DataFrame -> DataFrame jobs, grouped by domain."""
