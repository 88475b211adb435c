"""Publishing both rankings to a relational database with one transaction.

The new rows of each model are bulk-loaded into staging tables with Spark's
parallel, batched JDBC writer.  Then, over one connection and one
transaction, both stored tables are created if missing (keyed, no nulls)
and merged from staging with ``INSERT ... ON CONFLICT ... DO UPDATE``: new
keys inserted, existing keys updated, nothing deleted.  A failure rolls
both tables back.  The statements use PostgreSQL syntax.

The address and credentials always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrecs import schemas as S
from adrecs.sources.models import conform_model_rows

_SQL_TYPES = {"ctr": "DOUBLE PRECISION", "views": "INT"}


def _create(model: S.Model) -> str:
    return (
        f"CREATE TABLE IF NOT EXISTS {model.table} ("
        "advertiser_id VARCHAR NOT NULL, product_id VARCHAR NOT NULL, "
        f"{model.metric} {_SQL_TYPES[model.metric]} NOT NULL, date DATE NOT NULL, "
        "PRIMARY KEY (advertiser_id, product_id, date))"
    )


def _merge(model: S.Model, staging: str) -> str:
    m = model.metric
    return (
        f"INSERT INTO {model.table} (advertiser_id, product_id, {m}, date) "
        f"SELECT advertiser_id, product_id, {m}, date FROM {staging} "
        f"ON CONFLICT (advertiser_id, product_id, date) DO UPDATE SET {m} = EXCLUDED.{m}"
    )


def publish_models(
    spark: SparkSession,
    ctr_rows: DataFrame,
    product_rows: DataFrame,
    url: str,
    properties: dict[str, str],
    staging_suffix: str = "_staging",
) -> None:
    """Upsert new TopCTR and TopProduct rows into the database at ``url`` atomically.

    ``properties`` carries ``user``, ``password`` and ``driver`` as the
    caller supplies them.  Rows should be checked with
    ``operators.upsert.check_model_rows`` first.
    """
    pairs = [(S.TOP_CTR, ctr_rows), (S.TOP_PRODUCT, product_rows)]
    for model, rows in pairs:
        conform_model_rows(rows, model).write.jdbc(
            url, f"{model.table}{staging_suffix}", mode="overwrite", properties=properties
        )
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for model, _ in pairs:
            stmt.execute(_create(model))
        for model, _ in pairs:
            stmt.execute(_merge(model, f"{model.table}{staging_suffix}"))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_models(spark: SparkSession, url: str, properties: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Both stored tables read back from the database."""
    return (
        spark.read.jdbc(url, S.TOP_CTR.table, properties=properties),
        spark.read.jdbc(url, S.TOP_PRODUCT.table, properties=properties),
    )
