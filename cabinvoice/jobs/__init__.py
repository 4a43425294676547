"""Batch jobs that write data: ingestion, scoring, maintenance, exports and dashboard refresh."""
