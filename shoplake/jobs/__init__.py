"""Scheduled batch jobs that write their results to storage. All are safe to rerun."""
