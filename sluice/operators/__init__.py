"""DataFrame-to-DataFrame transforms that make up the jobs."""
