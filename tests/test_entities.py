"""Entity decoding agrees with Python's html.unescape on generated text."""

import html

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomflow.functions import markup as M

PIECES = ["&#%d;" % n for n in (0, 1, 9, 10, 11, 13, 31, 32, 127, 128, 129, 141, 159, 160, 0xFDD0, 0xFFFE,
                                 0xFFFF, 0x1FFFF, 0x10FFFF, 0x110000, 55296, 12354, 12288)]
PIECES += ["&#x41;", "&#X80;", "&#xfffe;", "&amp;", "&lt", "&gt;", "&nbsp;", "&copy", "&copyx", "&foo;", "&",
           "x", "&#", "&#x", "&AMP;", "&notin;", "&notit;", "あ", " ", "&#" + "9" * 50 + ";"]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), min_size=0, max_size=10), min_size=200, max_size=200))
def test_decode_matches_html_unescape(spark, texts):
    rows = [("".join(t),) for t in texts]
    df = spark.createDataFrame(rows, "s string")
    for r in df.select("s", M.decode_entities(F.col("s")).alias("d")).collect():
        assert r.d == html.unescape(r.s)
