"""Readers and writers: raw logs, stored ranking tables, CSV, JSON lines and JDBC."""
