"""Readers and writers for tables, the message broker, the lake, its catalog and exported files."""
