"""Readers and writers: landing files, layer tables, JDBC, topic messages."""
