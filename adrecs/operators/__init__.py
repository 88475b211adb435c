"""Filters, counts, rankings, upserts, reports and audits as DataFrame transformations."""
