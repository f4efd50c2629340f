"""Listing blocks in the usual form are read in few matches, any other form by the general rules."""

import pages as PG
from pyspark.sql import functions as F

from roomflow.functions import markup as M
from roomflow.functions import regular as R
from roomflow.operators import extract as X


def test_only_irregular_blocks_take_the_general_rules(spark):
    plain = PG.page()
    pages = {
        "plain": plain,
        "reading": plain.replace("青葉ハイツ", "<ruby>青葉<rt>あおば</rt></ruby>ハイツ", 1),
        "open": plain.replace("青葉ハイツ", "<b>青葉ハイツ", 1),
        "in_value": plain.replace("<body>", "<body><p data-t='<div class=\"cassetteitem\"></div>'></p>", 1),
    }
    df = spark.createDataFrame(list(pages.items()), "name string, html string")
    found = R.blocks(M.without_noise(F.col("html")), "div", "cassetteitem", lambda p: F.array(F.lit("general")))
    sizes = {r.name: len(r.b) if r.b != ["general"] else None for r in df.select("name", found.alias("b")).collect()}
    assert sizes == {"plain": 2, "reading": 2, "open": None, "in_value": None}


def test_parse_expressions_are_built_once(spark):
    df = PG.frame(spark, [PG.capture(1, PG.page())])
    X.parse_pages(df)
    built = X._parse_columns.cache_info().misses
    assert X.parse_pages(df.limit(1)).first().cut == 0
    assert X._parse_columns.cache_info().misses == built
