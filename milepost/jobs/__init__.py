"""Batch jobs that maintain stored tables and exports. All are safe to rerun."""
