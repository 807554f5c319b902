"""Batch jobs that publish their results to output directories and return run reports."""
