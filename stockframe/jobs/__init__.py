"""Batch jobs that publish output: stateful syncs and one-off exports."""
