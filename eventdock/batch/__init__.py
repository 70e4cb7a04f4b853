"""Batch jobs that update a table and exit: backfills, corrections, recoveries and refreshes."""
