"""Properties checked against brute-force versions on generated and given rows."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from adrecs.functions.dates import parse_day
from adrecs.operators import ranking, reports
from adrecs.sources.catalog import TableFolder
from compare import bag

_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?")


def _brute_day(text):
    if text is None or not _SHAPE.fullmatch(text) or text[:4] == "0000":
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def _generated_texts(n=3000, seed=11):
    rng = random.Random(seed)
    alphabet = "0123456789-: T./xZ"
    out = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.4:
            y, m, d = rng.randint(0, 2100), rng.randint(0, 13), rng.randint(0, 32)
            text = f"{y:04d}-{m:02d}-{d:02d}"
            if rng.random() < 0.4:
                text += rng.choice([" ", "T", "  ", "t"]) + f"{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}"
                if rng.random() < 0.5:
                    text += f":{rng.randint(0, 61):02d}" + rng.choice(["", ".5", ".123456789", ".", "Z"])
        elif kind < 0.7:
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 22)))
        else:
            base = f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02d}-{rng.randint(1, 31):02d}"
            pos = rng.randint(0, len(base))
            text = base[:pos] + rng.choice([" ", "x", "-", "0", ""]) + base[pos + 1:]
        out.append(text)
    return out + [None, "", "2024-02-29", "2023-02-29", "2024-12-10\n"]


def test_day_parser_matches_brute_force(spark):
    texts = _generated_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_day("t").alias("d")).collect()}
    wrong = [(t, got[i], _brute_day(t)) for i, t in enumerate(texts) if got[i] != _brute_day(t)]
    assert wrong == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_variation_law(spark, data_dir, folder):
    """Distinct products per advertiser-day = TopCTR rows + TopProduct rows - overlap."""
    t = TableFolder(f"{data_dir}/{folder}")
    ctr, prod = t.top_ctr_model(spark), t.top_products_model(spark)
    day = ["advertiser_id", "date"]
    n_ctr = ctr.groupBy(*day).agg(F.count(F.lit(1)).alias("c"))
    n_prod = prod.groupBy(*day).agg(F.count(F.lit(1)).alias("p"))
    overlap = reports.model_overlap_by_day(ctr, prod).withColumnRenamed("overlapping_products", "o")
    law = (
        n_ctr.join(n_prod, day, "full").join(overlap, day, "left").fillna(0)
        .select(*day, (F.col("c") + F.col("p") - F.col("o")).alias("distinct_products"))
    )
    assert bag(law.collect()) == bag(reports.advertiser_variation_by_day(ctr, prod).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lists_have_unique_keys_and_at_most_twenty_rows(spark, data_dir, folder):
    t = TableFolder(f"{data_dir}/{folder}")
    for df in (
        ranking.top_ctr(t.ads_views(spark), t.advertiser_ids(spark)),
        ranking.top_products(t.product_views(spark), t.advertiser_ids(spark)),
    ):
        assert df.groupBy("advertiser_id", "product_id", "date").count().where("count > 1").count() == 0
        assert df.groupBy("advertiser_id", "date").count().agg(F.max("count")).first()[0] <= 20
        ranks = df.groupBy("advertiser_id", "date").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
        assert ranks.where("m <> n").count() == 0


def test_csv_table_folder(spark, scratch, data_dir):
    """The logs read from CSV copies rank exactly as from Parquet."""
    src = TableFolder(f"{data_dir}/sf0.001")
    from adrecs.sources.files import write_csv

    for name in ("ads_views", "product_views", "advertiser_ids"):
        write_csv(spark.read.parquet(src.path(name)), f"{scratch}/{name}.csv")
    csv = TableFolder(scratch, fmt="csv")
    assert bag(ranking.top_ctr(csv.ads_views(spark), csv.advertiser_ids(spark)).collect()) == bag(
        ranking.top_ctr(src.ads_views(spark), src.advertiser_ids(spark)).collect()
    )
