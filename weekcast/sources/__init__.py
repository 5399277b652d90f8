"""Readers and writers of the landed tables and of stage snapshots."""
