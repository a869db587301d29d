"""Readers and writers: files, catalog tables, topics, databases and key-value stores."""
