"""Structured Streaming versions of ingestion and refresh. Each stream calls the
same DataFrame functions as the batch jobs, inside ``foreachBatch`` where the
step needs exact aggregates or keyed replacement."""
