"""Readers and writers for landed responses, lake tables, CSV exports and scratch storage."""
