"""Audited ingestion: load a table, count its records in the same pass, and record the run's outcome."""
