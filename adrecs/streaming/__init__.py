"""Structured Streaming forms of the active filter, the counts and the rankings."""
