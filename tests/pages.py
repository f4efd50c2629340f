"""Small invented listing pages for tests (all names, addresses and links are made up)."""

import datetime as dt

from roomflow import schemas

GOLDEN = """<html><head><title>テスト物件一覧</title><script>var t='<div class="cassetteitem">';</script></head><body>
<!-- <div class="cassetteitem">commented out</div> -->
<div class="cassetteitem">
<div class="cassetteitem_content"><div class="cassetteitem_content-title">　青葉ハイツ A&amp;B </div></div>
<ul>
<li class="cassetteitem_detail-col1">宮城県仙台市青葉区一番町１</li>
<li class="cassetteitem_detail-col2"><div class="cassetteitem_detail-text">南北線/広瀬通駅 歩5分</div><div class="cassetteitem_detail-text">　</div><div class="cassetteitem_detail-text">東西線/大町駅 歩8分</div></li>
<li class="cassetteitem_detail-col3"><div>築12年</div><div>5階建</div></li>
</ul>
<table>
UNIT1
UNIT2
</table>
</div>
MIDDLE<div id="b2" class="featured cassetteitem">
<div class="cassetteitem_content-title">コーポ泉</div>
<ul>
<li class="cassetteitem_detail-col1">宮城県仙台市泉区</li>
<li class="cassetteitem_detail-col2"></li>
COL3
</ul>
<table>
UNIT3
</table>
</div>
<ol class="pagination-parts"><li>1</li><li><a href="?page=2">2</a></li><li><a href="?page=3"> 3 </a></li></ol>
</body></html>"""

UNIT1 = ('<tr class="js-cassette_link"><td></td><td></td><td> 2階 </td><td>RENT1<span class="cassetteitem_price--administration">3000円</span>'
         '<span class="cassetteitem_price--deposit">-</span><span class="cassetteitem_price--gratuity">5.5万円</span>'
         '<span class="cassetteitem_madori">1K</span><span class="cassetteitem_menseki">25.5m<sup>2</sup></span>'
         '<a class="js-cassette_link_href" href="/unit/1/?a=1&amp;b=2">詳細</a></td></tr>')
RENT1 = '<span class="price cassetteitem_price--rent"><span>5.5</span>万円</span>'
UNIT2 = ('<tr class="js-cassette_link"><td></td><td></td><td>4階</td><td><span class="cassetteitem_price--rent">8万円</span>'
         '<span class="cassetteitem_price--administration">-</span><span class="cassetteitem_price--deposit">8万円</span>'
         '<span class="cassetteitem_price--gratuity">-</span><span class="cassetteitem_madori">2LDK</span>'
         '<span class="cassetteitem_menseki">51m<sup>2</sup></span>LINK2</td></tr>')
LINK2 = '<a href="/unit/2/" class="js-cassette_link_href other">詳細</a>'
UNIT3 = ('<tr class="js-cassette_link"><td></td><td></td><td>1階</td><td><span class="cassetteitem_price--rent">RENT3</span>'
         '<span class="cassetteitem_price--administration">2000円</span><span class="cassetteitem_price--deposit">-</span>'
         '<span class="cassetteitem_price--gratuity">-</span><span class="cassetteitem_madori">ワンルーム</span>'
         '<span class="cassetteitem_menseki">18m<sup>2</sup></span><a class="js-cassette_link_href" href="/unit/3/">詳細</a></td></tr>')
COL3 = '<li class="cassetteitem_detail-col3"><div>新築</div><div>2階建</div></li>'


def page(unit1=None, unit2=None, unit3=None, rent1=RENT1, link2=LINK2, rent3="4万円", col3=COL3, middle="", title=None):
    u1 = UNIT1.replace("RENT1", rent1) if unit1 is None else unit1
    u2 = UNIT2.replace("LINK2", link2) if unit2 is None else unit2
    u3 = UNIT3.replace("RENT3", rent3) if unit3 is None else unit3
    html = (GOLDEN.replace("UNIT1", u1).replace("UNIT2", u2).replace("UNIT3", u3)
            .replace("COL3", col3).replace("MIDDLE", middle))
    if title is not None:
        html = html.replace("<title>テスト物件一覧</title>", f"<title>{title}</title>")
    return html


FETCH_TS = dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def capture(capture_id, html, listing_page=1, run_id=0, fetch_seq=1, is_probe=False, status=200,
            crawl_date=dt.date(2025, 1, 2), prefecture="pa", city="ca", fetch_ts=FETCH_TS):
    return (capture_id, crawl_date, prefecture, city, listing_page, run_id, fetch_seq, fetch_ts,
            is_probe, status, html, fetch_ts)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.CAPTURES)
