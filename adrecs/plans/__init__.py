"""End-to-end jobs: the daily refresh, backfills, incremental refresh and replay."""
