"""Scheduled batch jobs. Each job is safe to rerun after an interruption."""
