"""Readers and writers for tables, text files and reports on any Hadoop-compatible file system."""
