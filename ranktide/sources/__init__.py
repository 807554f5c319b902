"""Readers, writers and generators: tables, text formats, snapshots and versioned directories."""
