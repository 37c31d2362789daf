"""Readers and writers: input tables, stored tables, CSV exports and message brokers."""
