"""Readers and writers: declared table schemas, text files, JDBC, wide-column cells."""
