"""Fixed schemas, keys and model names shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Key of a ranking row and of a stored model row.
KEY = ["advertiser_id", "product_id", "date"]

# Length of a ranked list per advertiser and day.
TOP_K = 20

# Exact event-type values that the CTR ranking counts.
CLICK = "click"
IMPRESSION = "impression"

# Names of the two log sources as they appear in tagged outputs.
ADS_SOURCE = "ads_views"
VIEWS_SOURCE = "product_views"

ADVERTISER_IDS = T.StructType([T.StructField("advertiser_id", T.StringType(), True)])

# Raw logs: every column is text as it landed, except the landing time.
ADS_VIEWS_RAW = T.StructType(
    [
        T.StructField("advertiser_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

PRODUCT_VIEWS_RAW = T.StructType(
    [
        T.StructField("advertiser_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

TOP_CTR_MODEL = T.StructType(
    [
        T.StructField("advertiser_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("ctr", T.DoubleType(), True),
        T.StructField("date", T.DateType(), True),
    ]
)

TOP_PRODUCTS_MODEL = T.StructType(
    [
        T.StructField("advertiser_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("views", T.IntegerType(), True),
        T.StructField("date", T.DateType(), True),
    ]
)


@dataclass(frozen=True)
class Model:
    """A recommendation model and the stored table that holds its rankings."""

    name: str
    table: str
    metric: str
    schema: T.StructType

    @property
    def metric_type(self) -> str:
        return self.schema[self.metric].dataType.simpleString()


TOP_CTR = Model("TopCTR", "top_ctr_model", "ctr", TOP_CTR_MODEL)
TOP_PRODUCT = Model("TopProduct", "top_products_model", "views", TOP_PRODUCTS_MODEL)

MODELS = {TOP_CTR.name: TOP_CTR, TOP_PRODUCT.name: TOP_PRODUCT}


def model_named(name: str) -> Model:
    """Return the model called exactly ``name``; any other name is an error."""
    if not isinstance(name, str) or name not in MODELS:
        raise ValueError(f"unknown model {name!r}: use one of {sorted(MODELS)}")
    return MODELS[name]
