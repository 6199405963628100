"""Readers and writers: input tables, the source database, the history store and report exports."""
