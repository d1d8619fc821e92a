"""Tables maintained incrementally by merging batches instead of recomputing the full history.

Each batch has a label that is committed atomically with its changes. Already processed batches are
skipped, and an interrupted job resumes after its last completed batch.
"""
