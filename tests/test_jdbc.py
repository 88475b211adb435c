"""Statements the database publisher sends (no database is started here)."""

from __future__ import annotations

from adrecs import schemas as S
from adrecs.sources import jdbc


def test_create_statements_declare_key_and_not_null():
    for model in (S.TOP_CTR, S.TOP_PRODUCT):
        sql = jdbc._create(model)
        assert sql.startswith(f"CREATE TABLE IF NOT EXISTS {model.table} (")
        assert "PRIMARY KEY (advertiser_id, product_id, date)" in sql
        assert sql.count("NOT NULL") == 4


def test_merge_statements_insert_or_update_and_never_delete():
    for model in (S.TOP_CTR, S.TOP_PRODUCT):
        sql = jdbc._merge(model, f"{model.table}_staging")
        assert f"INSERT INTO {model.table}" in sql and f"FROM {model.table}_staging" in sql
        assert f"ON CONFLICT (advertiser_id, product_id, date) DO UPDATE SET {model.metric} = EXCLUDED.{model.metric}" in sql
        assert "DELETE" not in sql.upper()
