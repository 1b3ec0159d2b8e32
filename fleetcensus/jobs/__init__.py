"""Batch jobs that read input DataFrames and update a lake. Each can be rerun if interrupted."""
