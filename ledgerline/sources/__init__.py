"""Readers and writers: warehouse tables, staged files, documents, JDBC."""
