"""Load plans: each job's configured read and write paths, and the dependencies between jobs."""
