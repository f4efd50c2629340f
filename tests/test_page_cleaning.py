"""Regular pages need no levels, and a title is read without the rest of its page."""

import pages as PG

from roomflow.functions import markup as M
from roomflow.operators import pages as P


def test_levels_only_where_ends_are_missing(spark):
    title = "<title>a<!-- </title> -->b</title>"
    pages = [PG.page(), PG.page().replace("</li>", "", 1), f"<script>'<title>no</title>'</script>{title}<title>c</title>"]
    df = spark.createDataFrame(list(enumerate(pages)), "i int, html string")
    rows = P.soft_block_flags(df.withColumn("cleaned", M.clean_page("html"))).orderBy("i").collect()
    assert ["\x02" in r.cleaned for r in rows] == [False, True, False]
    assert rows[2].title == "ab"
