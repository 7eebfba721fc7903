"""Readers and writers: raw tables, JSON, CSV, JDBC and HTTP."""
