"""Structured Streaming jobs: restartable ingestion, de-duplication, merge and scoring.

Every job reads a file source with a declared schema, keeps its progress in a checkpoint
folder, and writes either through the exactly-once file sink or through ``foreachBatch``
into a folder named by the batch id, so a batch replayed after a failure overwrites its own
output instead of adding to it.
"""
