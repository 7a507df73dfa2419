"""Readers and writers for the tables and file formats used by the jobs."""
