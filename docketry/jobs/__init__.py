"""Batch jobs that update a store or export from it. To recover from a failure, rerun the same job."""
