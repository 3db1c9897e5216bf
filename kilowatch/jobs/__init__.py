"""Batch jobs that write outputs. Each is safe to rerun with the same arguments."""
