"""Brute-force reading of listing pages with Python's stdlib HTML parser.

Tests compare the Spark extraction with this independent, tree-based reading
of the same pages.  It follows the rules the library documents: a stack of
open elements where an end tag closes up to the latest open element of its
name (and is ignored when none is open), elements left open end with the
body, comments and script/style content are not markup, and text leaves out
template, rt and rp.
"""

from __future__ import annotations

import hashlib
import re
import sys
from html.parser import HTMLParser

sys.setrecursionlimit(20_000)  # pages may nest thousands of elements

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr"}
TEXTLESS = {"script", "style", "template", "rt", "rp"}
ASCII_WS = " \t\n\f\r"
STRIP = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def iter(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.iter()

    def find_all(self, tag, cls=None):
        return [n for n in self.iter() if n.tag == tag and (cls is None or cls in n.classes())]

    def find(self, tag, cls=None):
        found = self.find_all(tag, cls)
        return found[0] if found else None

    def text(self):
        out = []

        def walk(n):
            for c in n.children:
                if isinstance(c, Node):
                    if c.tag not in TEXTLESS:
                        walk(c)
                else:
                    out.append(c)

        walk(self)
        return "".join(out).strip(STRIP)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        if self.cur.tag in ("script", "style"):
            return
        if data and data.strip(ASCII_WS) == "":
            data = "\n" if "\n" in data else " "
        self.cur.children.append(data)


def parse(html: str) -> Node:
    # A tag cut off at the end of the body is dropped.
    html = re.sub(r"<[A-Za-z/!?][^>]*\Z", "", html)
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def title(root: Node):
    t = root.find("title")
    return None if t is None else t.text()


def buildings(root: Node):
    """Building headers and unit rows, as the listing rules read them."""
    out = []
    for bpos, b in enumerate(root.find_all("div", "cassetteitem")):
        name = b.find("div", "cassetteitem_content-title")
        col1 = b.find("li", "cassetteitem_detail-col1")
        col2 = b.find("li", "cassetteitem_detail-col2")
        col3 = b.find("li", "cassetteitem_detail-col3")
        metas = col3.find_all("div") if col3 else []
        reason = None
        for cond, r in ((name is None, "missing_name"), (col1 is None, "missing_col1"),
                        (col2 is None, "missing_col2"), (col3 is None, "missing_col3"),
                        (len(metas) < 2, "missing_meta")):
            if cond:
                reason = r
                break
        stations = None
        if col2 is not None:
            stations = [t for t in (d.text() for d in col2.find_all("div", "cassetteitem_detail-text")) if t != ""]
        units = []
        for row in b.find_all("tr", "js-cassette_link"):
            spans = {}
            for f, cls in (("monthly_rent", "cassetteitem_price--rent"),
                           ("management_fee", "cassetteitem_price--administration"),
                           ("deposit", "cassetteitem_price--deposit"),
                           ("gratuity", "cassetteitem_price--gratuity"),
                           ("madori", "cassetteitem_madori"), ("menseki", "cassetteitem_menseki")):
                s = row.find("span", cls)
                spans[f] = None if s is None else s.text()
            link = row.find("a", "js-cassette_link_href")
            href = None if link is None else link.attrs.get("href")
            tds = row.find_all("td")
            floor = tds[2].text() if len(tds) > 2 else None
            if any(v is None for v in spans.values()):
                status, why = "skip", "missing_span"
            elif link is None:
                status, why = "abort", "missing_link"
            elif href is None:
                status, why = "skip", "missing_href"
            elif floor is None:
                status, why = "skip", "missing_cell"
            else:
                status, why = "ok", None
            units.append(dict(spans, apartment_floor=floor, href=href, status=status, reason=why))
        out.append(dict(
            building_pos=bpos,
            property_name=None if name is None else name.text(),
            location=None if col1 is None else col1.text(),
            stations=stations,
            building_age=metas[0].text() if len(metas) > 0 else None,
            building_type=metas[1].text() if len(metas) > 1 else None,
            abort_reason=reason,
            units=units,
        ))
    return out


def records(html: str, origin: str = "https://heyanavi.example"):
    """(building_pos, unit_pos, fields) of every record the page yields."""
    out = []
    for b in buildings(parse(html)):
        if b["abort_reason"] is not None:
            return out
        for upos, u in enumerate(b["units"]):
            if u["status"] == "abort":
                return out
            if u["status"] == "ok":
                url = origin + u["href"]
                out.append((b["building_pos"], upos, dict(
                    property_name=b["property_name"], location=b["location"],
                    stations=b["stations"], building_age=b["building_age"],
                    building_type=b["building_type"], monthly_rent=u["monthly_rent"],
                    management_fee=u["management_fee"], deposit=u["deposit"],
                    gratuity=u["gratuity"], madori=u["madori"], menseki=u["menseki"],
                    apartment_floor=u["apartment_floor"], url=url,
                    url_key=hashlib.sha1(url.encode("utf-8")).hexdigest())))
    return out
