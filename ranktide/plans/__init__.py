"""Execution utilities for large jobs: lineage truncation, iteration, skew handling and global ordering."""
