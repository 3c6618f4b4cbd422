"""DataFrame operators the jobs are built from."""
