"""Readers and writers: import tables, raw dump files, bulk text and JDBC."""
