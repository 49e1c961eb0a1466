"""Readers and writers for input tables, event files, and the logs and tables that jobs maintain."""
