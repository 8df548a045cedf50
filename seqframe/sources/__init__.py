"""Readers and writers: tables, text folders, vector files, models and run reports."""
