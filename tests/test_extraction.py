"""Listing extraction on a golden page and its mutations."""

import random

import pytest
from pyspark.sql import functions as F

import html_oracle as O
import pages as PG
from roomflow.plans.inputs import Inputs


# Each mutation changes one thing in the page; the expected units follow the
# order-dependent skip/abort rules (skip a row, or stop the page keeping what
# came before).
MUTATIONS = {
    "no_rent_span": (dict(rent1=""), [(0, 1), (1, 0)]),
    "no_href": (dict(link2='<a class="js-cassette_link_href">x</a>'), [(0, 0), (1, 0)]),
    "no_link": (dict(link2=""), [(0, 0)]),
    "skip_before_abort": (dict(link2="", unit2=PG.UNIT2.replace("LINK2", "").replace(
        '<span class="cassetteitem_price--rent">8万円</span>', "")), [(0, 0), (1, 0)]),
    "two_cells": (dict(unit1=PG.UNIT1.replace("RENT1", PG.RENT1).replace("<td></td><td></td>", "", 1)), [(0, 1), (1, 0)]),
    "one_meta_div": (dict(col3='<li class="cassetteitem_detail-col3"><div>新築</div></li>'), [(0, 0), (0, 1)]),
    "empty_rent": (dict(rent3=""), [(0, 0), (0, 1), (1, 0)]),
    "repeated_row": (dict(unit3=PG.UNIT3.replace("RENT3", "4万円") * 2), [(0, 0), (0, 1), (1, 0), (1, 1)]),
    "nameless_header_between": (dict(middle='<div class="cassetteitem"><ul><li class="cassetteitem_detail-col1">x</li></ul></div>'), [(0, 0), (0, 1)]),
}


TEXT_CASES = [
    ("<b>1</b>\n\t\t<b>2</b>", "1\n2"),
    ("<ruby>泉<rp>(</rp><rt>いずみ</rt><rp>)</rp></ruby>荘", "泉荘"),
    ("&nbsp;1K&nbsp;", "1K"),
    ("&lt;b&gt;&amp;lt;", "<b>&lt;"),
    ("&#12354;&#x3042;&#150;", "ああ–"),
    ("&#1114112;", "�"),
    ("<!-- x -->a<script>b</script>c", "ac"),
    ("　x　", "x"),
]


@pytest.mark.parametrize("inner,expected", TEXT_CASES)
def test_text_rules(spark, inner, expected):
    from roomflow.functions import markup as M

    df = spark.createDataFrame([(f"<div>{inner}</div>",)], "h string")
    got = df.select(M.text(M.first_element(M.clean_page(F.col("h")), "div")).alias("t")).first().t
    assert got == expected
    brute = O.parse(f"<div>{inner}</div>").find("div").text()
    assert got == brute


def _deep(tag, content, levels=1000):
    return f"<{tag}>" * levels + content + f"</{tag}>" * levels


# Legal or tolerated markup that must not change which listings are read.
LENIENT = {
    "deep_divs": lambda h: h.replace('<div class="cassetteitem">', '<div class="cassetteitem">' + _deep("div", "x"), 1),
    "deep_rent": lambda h: h.replace("5.5万円", _deep("span", "5.5万円"), 1),
    "deep_cells": lambda h: h.replace("<td></td>", "<td><table>" + _deep("td", "") + "</table></td>", 1),
    "angle_in_value": lambda h: h.replace("青葉ハイツ", '<img alt="a > b" src=\'>\'>青葉ハイツ', 1),
    "closed_by_others": lambda h: h.replace("青葉ハイツ", "<ul><li><b>青葉<li><i></u></b></ul>ハイツ", 1),
    "open_reading": lambda h: h.replace("青葉ハイツ", "<ruby>青葉<rt>あおば</ruby>ハイツ", 1),
    "template": lambda h: h.replace("<body>", "<body><template>", 1) + "</template>",
}


def test_elements_of_shuffled_tags_equal_the_parser(spark):
    from roomflow.functions import markup as M

    pick = random.Random(11)
    # Made-up markup: tags in any order, so most are left open, closed twice or closed by another.
    tags = ["<div>", "</div>", "<div class=x>", "<li>", "</li>", "<LI a='>'>", "</b>", "<b>", "<br>", "<div/>", "<div a=b/>", "<rt>", "</rt>", "t", " ", "u"]
    pages = ["".join(pick.choices(tags, k=pick.randint(1, 90))) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(pages)), "i int, h string").withColumn("h", M.clean_page("h"))
    found = df.select("i", *[F.transform(M.elements(F.col("h"), *e), M.text).alias(n) for n, e in {"div": ["div"], "x": ["div", "x"], "li": ["li"]}.items()])
    for r in found.collect():
        tree = O.parse(pages[r.i])
        for got, of in ((r.div, ["div"]), (r.x, ["div", "x"]), (r.li, ["li"])):
            assert got == [n.text() for n in tree.find_all(*of)], pages[r.i]
