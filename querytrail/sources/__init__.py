"""Readers and writers: input tables, stored tables, the archive, text files and HTTP."""
