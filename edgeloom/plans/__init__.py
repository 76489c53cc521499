"""Table-level reports, community detection runs and file-to-file jobs."""
