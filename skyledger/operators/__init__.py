"""DataFrame transformations that the jobs, reports and models are built from."""
