"""Structured Streaming jobs.

Each job takes streaming DataFrames and a `folder` on shared storage for its checkpoint
and tables, and returns a `DataStreamWriter`. Set a trigger on the writer and pass it
to `batches.start`. Restart with the same folder to resume from the checkpoint.
"""
