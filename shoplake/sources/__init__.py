"""Readers and writers: broker feeds, extracts, dropped files, JDBC and lake tables."""
