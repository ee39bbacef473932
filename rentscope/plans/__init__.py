"""Multi-step plans that write: the batch workflow, staged table replacement
and merges, the incremental daily table, and batch landing ingest."""
