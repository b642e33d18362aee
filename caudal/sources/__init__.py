"""Readers and writers: tables, delivered files and raw metadata lines."""
