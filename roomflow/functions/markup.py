"""Read HTML markup with native Spark expressions.

Pages are read with Java regular expressions inside the JVM, so extraction
runs in the scan stage with no Python workers and no shuffle.

The reading model is the one a lenient HTML parser gives:

* tag and attribute names ignore case, class values keep it, and a class
  matches as one whole token among the element's classes;
* comments and the content of ``script`` and ``style`` are not markup;
* an end tag closes the latest open element of its name and all that were
  opened since; without such an element it is ignored;
* an element left open ends with the body, and a tag cut off at the end of
  the body is dropped;
* an element's text joins its descendant text with no separator, leaves out
  ``template``, ``rt`` and ``rp``, turns a run of ASCII white space between
  two tags into one newline (if it holds one) or one space, decodes entities
  once (after the tags are removed) and trims Unicode white space at both
  ends.

:func:`clean_page` applies the page-wide part of these rules once per page.
A page whose elements all have their own end tags in the right order stays as
it is; any other gets each element's level written into its tags.
:func:`elements` then finds elements of a tag (optionally with a class token)
in document order, nested matches included, each as its full markup: an element
ends at the first end tag of its own level or, where the page needs no levels,
at the end tag that balances its start.
"""

from __future__ import annotations

import html.entities
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[ \t\n\f\r]"

# Stands before and after an element's level in its tags: "<div>" at level 3 becomes "<" mark "3" mark "div>",
# and its end tag "</" mark "3>".  No page holds this control character inside a tag.
_MARK = "\x02"
_LEVEL = rf"(?:{_MARK}[0-9]++{_MARK})?+"
# Stands for a "<" inside a tag with a level, so that no attribute value reads as a tag.
_INNER = "\x03"
VOID = ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
# Tags whose levels are found together; see nested().
_TAGS_AT_ONCE = 32

# What stands in a tag after its name, up to the closing ">": a quoted value may hold a ">" itself.
_ATTRS = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# The same, taken step by step until what follows matches.
_SOME_ATTRS = r"""(?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*?"""

# Comments, then script and style elements: one pass, so a comment opener
# inside a script (or a script tag inside a comment) is read as the parser
# reads it.  Each is replaced by an empty markup placeholder, which still
# separates the text on either side as the original markup did.
def _noise(group: int) -> str:
    """Noise as a pattern whose one group has the number ``group``."""
    return rf"<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s/>]){_ATTRS}>.*?(?:</\{group}\s*>|\z))"


_NOISE = rf"(?is){_noise(1)}"
# All up to the end of the first title; an end tag inside noise does not count.
_TO_TITLE = (
    rf"(?is)\A(?:[^<]++|{_noise(1)}|<(?!title[\s/>]))*+<title(?=[\s/>])"
    rf"(?:[^<]++|{_noise(2)}|<(?!/title\s*+>))*+(?:</title\s*+>|\z)"
)
# The elements template, rt and rp may hold other elements, but their text is
# never part of an element's text.
_TEXTLESS = (
    rf"(?is)<(?:{_MARK}([0-9]++){_MARK}(?:rt|rp|template)(?=[\s/>]){_ATTRS}>.*?(?:</{_MARK}\1>|\z)"
    r"|(rt|rp)(?=[\s>])[^>]*+>[^<]*+</\2>)"
)
# A tag cut off by the end of the body.
_CUT_TAG = r"<[A-Za-z/!?][^>]*+\z"
# Runs of ASCII white space between two tags.
_GAP_NEWLINE = r"(?<=>)[ \t\f\r]*(\n)[ \t\n\f\r]*(?=<)"
_GAP_SPACE = r"(?<=>)[ \t\f\r]+(?=<)"
# Any tag, declaration, placeholder or processing instruction.
_ANY_TAG = rf"</?[A-Za-z]{_ATTRS}>|<[!?][^>]*>"
_ANY_NESTED_TAG = rf"</?{_MARK}{_ATTRS}>|{_ANY_TAG}"
# Unicode white space (as Python's str.strip sees it) at either end.
_STRIP = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def clean_page(html: Column) -> Column:
    """Page-wide markup rules, applied once before any element lookup."""
    return with_ends(_even_gaps(without_noise(html)))


def clean_structure(html: Column) -> Column:
    """The page-wide rules that decide which elements exist.  Enough for
    presence and counting, where text is not needed."""
    return with_ends(without_noise(html))


def with_ends(page: Column) -> Column:
    """The page in a form in which every element's end can be found."""
    return once(page, lambda p: F.when(_balanced(p), p).otherwise(nested(p)))


def clean_title(html: Column) -> Column:
    """:func:`clean_page` of the page up to the end of its first title."""
    return nested(_even_gaps(without_noise(F.regexp_extract(html, _TO_TITLE, 0))))


def without_noise(html: Column) -> Column:
    # Only a page with a "<" after its last ">" can end in a cut tag.
    ends_cut = lambda p: F.contains(F.substring_index(p, ">", -1), F.lit("<"))
    return once(
        F.regexp_replace(html, _NOISE, "<!>"),
        lambda p: F.when(ends_cut(p), F.regexp_replace(p, _CUT_TAG, "")).otherwise(p),
    )


def _even_gaps(page: Column) -> Column:
    """A run of ASCII white space between two tags becomes one newline (if it holds one) or one space."""
    return F.regexp_replace(F.regexp_replace(page, _GAP_NEWLINE, "$1"), _GAP_SPACE, " ")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


# Levels of elements that one reduction of a page's outline takes away, and the number of reductions.
_LEVELS_AT_ONCE = 3
_REDUCTIONS = 8
# A quoted attribute value that holds "<" or ">".
_TAG_IN_VALUE = r"""=\s*+(?:"[^"<>]*+[<>]|'[^'<>]*+[<>])"""
# Text and tags without content, or text and the start of any other tag (group 1).
_OUTLINE = (
    rf"[^<]*+(?:<(?:[!?]|(?:{'|'.join(VOID)})(?=[\s/>]))[^<>]*+>"
    r"|(</?[a-z][a-z0-9]*+)(?=[\s/>])[^<>]*+(?<!/)>|(?<=[^<])(?=<)|\z)"
)


def _whole_outline(levels: int) -> str:
    """Pattern of an element in an outline ("<ul<li</li</ul") with up to ``levels`` levels."""
    pattern = ""
    for group in range(levels, 0, -1):
        inner = f"(?:{pattern})*+" if pattern else ""
        pattern = rf"<([a-z0-9]++){inner}</\{group}(?![a-z0-9])"
    return pattern


def _balanced(page: Column) -> Column:
    """Whether every element has its own end tag, in the right order and at most ``_LEVELS_AT_ONCE * _REDUCTIONS``
    levels deep, and the page holds nothing that needs a closer reading."""
    outline = F.regexp_replace(page, _OUTLINE, "$1")
    textless = r"<(?:rt|rp|template)(?![a-z0-9])"

    def reduced(names: Column) -> Column:
        rest = names
        for _ in range(_REDUCTIONS):
            rest = F.regexp_replace(rest, _whole_outline(_LEVELS_AT_ONCE), "")
        return ~names.rlike(textless) & (rest == "")

    return ~page.rlike(_TAG_IN_VALUE) & once(outline, reduced)


def _follow(state: Column, tag: Column) -> Column:
    """The names of the elements open after a tag ("<li<ul<div<"), their number, and the tags written so far.

    An end tag writes one end for every element that it closes.
    """
    open_, depth, written = state["open"], state["depth"], state["written"]
    after = lambda now_open, now_depth, text: F.struct(
        now_open.alias("open"), now_depth.alias("depth"), F.array_append(written, text).alias("written")
    )
    end = lambda level: F.concat(F.lit(f"</{_MARK}"), level.cast("string"), F.lit(">"))
    start = F.concat(F.lit(f"<{_MARK}"), depth.cast("string"), F.lit(_MARK), F.substring(tag["text"], F.lit(2), F.length(tag["text"])))
    without = lambda n: F.substring(open_, n + 1, F.length(open_))
    own = F.concat(F.lit("<"), tag["name"], F.lit("<"))

    def farther(at: Column) -> Column:
        level = depth - F.size(F.split(F.substring(open_, F.lit(1), at), "<")) + 1
        ends = F.array_join(F.transform(F.sequence(depth - 1, level, F.lit(-1)), end), "")
        return after(without(at + F.length(tag["name"])), level, ends)

    return (
        F.when(tag["kind"] == "start", after(F.concat(F.lit("<"), tag["name"], open_), depth + 1, start))
        .when(tag["kind"] == "whole", after(open_, depth, F.concat(start, end(depth))))
        .when(tag["kind"] == "other", after(open_, depth, tag["text"]))
        .when(open_.startswith(own), after(without(F.length(tag["name"]) + 1), depth - 1, end(depth - 1)))
        .when(F.contains(open_, own), farther(F.instr(open_, own)))
        .otherwise(after(open_, depth, F.lit("<!>")))
    )


def nested(page: Column) -> Column:
    """The page with every element's level in its tags, and every element that an end tag closes ended explicitly.

    Arrays grow by copying, so the tags written are gathered in pieces.
    """
    name = lambda t: F.lower(F.regexp_extract(t, r"^</?([A-Za-z][^\s/>]*)", 1))
    # In an attribute value without quotes a slash is part of the value.
    whole = lambda t: t.endswith("/>") & ~t.rlike(r"""=\s*[^\s"'>][^\s>]*/>\z""")
    kind = lambda t, n: (
        F.when(t.startswith("</"), "end").when((n == "") | n.isin(VOID), "other").when(whole(t), "whole").otherwise("start")
    )
    flat = lambda t: F.concat(F.lit("<"), F.translate(F.substring(t, F.lit(2), F.length(t)), "<", _INNER))
    named = lambda t: once(name(t), lambda n: F.struct(flat(t).alias("text"), n.alias("name"), kind(t, n).alias("kind")))
    none = lambda of: F.array().cast(f"array<{of}>")

    def piece(state: Column, tags: Column) -> Column:
        start = F.struct(state["open"].alias("open"), state["depth"].alias("depth"), none("string").alias("written"))
        add = lambda s: F.struct(s["open"].alias("open"), s["depth"].alias("depth"), F.array_append(state["written"], s["written"]).alias("written"))
        return once(F.aggregate(F.transform(tags, named), start, _follow), add)

    def levels(tags: Column) -> Column:
        last = F.floor(F.greatest(F.size(tags) - 1, F.lit(0)) / _TAGS_AT_ONCE).cast("int")
        pieces = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(tags, k * _TAGS_AT_ONCE + 1, _TAGS_AT_ONCE))
        start = F.struct(F.lit("<").alias("open"), F.lit(0).alias("depth"), none("array<string>").alias("written"))
        return F.flatten(F.aggregate(pieces, start, piece)["written"])

    def joined(p: Column) -> Column:
        tags = once(F.regexp_extract_all(p, F.lit(_ANY_TAG), 0), levels)
        parts = F.struct(F.split(p, _ANY_TAG).alias("texts"), tags.alias("tags"))
        return once(parts, lambda x: F.array_join(F.transform(x["texts"], lambda t, i: F.concat(t, F.coalesce(F.get(x["tags"], i), F.lit("")))), ""))

    return once(page, joined)


def _name(tag: str) -> str:
    return rf"(?i:{tag})(?=[\s/>])"


def _class_check(cls: str) -> str:
    """Lookahead inside an open tag: the class attribute holds token ``cls``."""
    c = rf"\Q{cls}\E"
    return (
        rf"(?={_SOME_ATTRS}\s(?i:class)\s*=\s*(?:"
        rf"\"(?:[^\"]*?{WS})?{c}(?=[ \t\n\f\r\"])"
        rf"|'(?:[^']*?{WS})?{c}(?=[ \t\n\f\r'])"
        rf"|{c}(?=[ \t\n\f\r/>])))"
    )


def _balanced_content(tag: str) -> str:
    """Pattern of an element's content on a balanced page, where other elements of its tag may stand in each other."""
    other = rf"[^<]++|<(?!/?{tag}[\s/>])"
    pattern = rf"(?:{other})*+"
    for _ in range(_LEVELS_AT_ONCE * _REDUCTIONS):
        pattern = rf"(?:{other}|<{tag}(?=[\s/>])[^>]*+>{pattern}</{tag}(?=[\s/>])[^>]*+>)*+"
    return pattern


@lru_cache(maxsize=None)
def element_pattern(tag: str, cls: str | None = None) -> str:
    """Pattern whose group 1 is each matching element's full markup; one left open ends with the input."""
    start = rf"{_name(tag)}{_class_check(cls) if cls else ''}{_ATTRS}>"
    by_level = rf"{_MARK}([0-9]++){_MARK}{start}(?:[^<]++|<(?!/{_MARK}\2>))*+(?:</{_MARK}\2>|\z)"
    return rf"(?=(<(?:{by_level}|{start}{_balanced_content(tag)}</{tag}(?=[\s/>])[^>]*+>)))"


@lru_cache(maxsize=None)
def open_tag_pattern(tag: str, cls: str | None = None) -> str:
    """Pattern whose group 1 is the attribute text of each matching open tag."""
    check = _class_check(cls) if cls else ""
    return rf"<{_LEVEL}{_name(tag)}{check}({_ATTRS})>"


def elements(fragment: Column, tag: str, cls: str | None = None) -> Column:
    """All ``tag`` elements (with class token ``cls``) in document order."""
    return F.regexp_extract_all(fragment, F.lit(element_pattern(tag, cls)), 1)


def first_element(fragment: Column, tag: str, cls: str | None = None) -> Column:
    """The first matching element, or null when there is none (the search
    stops at the first match; an element's markup is never empty)."""
    return once(F.regexp_extract(fragment, element_pattern(tag, cls), 1), lambda found: F.when(found != "", found))


_OWN_CLASS = rf"""^<{_LEVEL}[A-Za-z][A-Za-z0-9]*{_SOME_ATTRS}\s(?i:class)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""


def class_tokens(element: Column) -> Column:
    """Class tokens of the element's own open tag (empty when it has none)."""
    value = F.translate(F.regexp_extract(element, _OWN_CLASS, 1), "\"'", "")
    return F.filter(F.split(value, r"[ \t\n\f\r]+"), lambda t: t != "")


def has_open_tag(fragment: Column, tag: str, cls: str | None = None) -> Column:
    """Whether an element exists: an element left open still ends with the
    body, so its open tag is enough."""
    return fragment.rlike(open_tag_pattern(tag, cls))


def count_open_tags(fragment: Column, tag: str) -> Column:
    return F.size(F.regexp_extract_all(fragment, F.lit(rf"<{_LEVEL}{_name(tag)}"), 0))


_ANY_CLASS = rf"""<{_LEVEL}(?i:span)(?=[\s/>]){_SOME_ATTRS}\s(?i:class)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""


def span_class_tokens(fragment: Column) -> Column:
    """Every class token of every span open tag in the fragment."""
    values = F.regexp_extract_all(fragment, F.lit(_ANY_CLASS), 1)
    tokens = F.transform(values, lambda v: F.split(F.translate(v, "\"'", ""), r"[ \t\n\f\r]+"))
    return F.flatten(tokens)


def open_tags(fragment: Column, tag: str, cls: str | None = None) -> Column:
    """Attribute text of every matching open tag, in document order."""
    return F.regexp_extract_all(fragment, F.lit(open_tag_pattern(tag, cls)), 1)


def raw_attribute(attrs: Column, name: str) -> Column:
    """Value of attribute ``name`` in an open tag's attribute text, as
    written (entities not decoded); null when the attribute is absent."""
    value = r"""(?:"([^"]*)"|'([^']*)'|([^\s>]*))"""
    others = r"""(?:[^=]|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*?"""
    pattern = rf"""\A{others}(?:\A|(?<=[\s/"']))(?i:{name})(?![^\s=/>])(?:\s*=\s*{value})?"""
    # At most one of the three groups holds text; an attribute without a value is empty.
    parts = [F.regexp_extract(attrs, pattern, k) for k in (1, 2, 3)]
    return F.when(attrs.rlike(pattern), F.translate(F.concat(*parts), _INNER, "<"))


def attribute(attrs: Column, name: str) -> Column:
    """Value of attribute ``name``, entities decoded, not trimmed."""
    return decode_entities(raw_attribute(attrs, name))


def strip_unicode(s: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` keeps U+3000 and U+00A0)."""
    return F.regexp_replace(s, _STRIP, "")


def without_tags(element: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(_even_gaps(element), _TEXTLESS, "<!>"), _ANY_NESTED_TAG, "")


def text(element: Column) -> Column:
    """Text of an element's markup: tags dropped, entities decoded once,
    Unicode white space trimmed."""
    return strip_unicode(once(without_tags(element), decode_entities))


def texts(elements_: Column, raw_values: list[Column] | None = None) -> Column:
    """:func:`text` of every element of an array, with one decoder for the
    whole array (so a row's fields share one copy of the entity table).

    ``raw_values`` (attribute values) are appended after the elements and
    only decoded: their tags are not removed and their white space is kept.
    """
    bare = F.transform(elements_, lambda e: F.struct(without_tags(e).alias("v"),
                                                     F.lit(True).alias("strip")))
    if raw_values:
        extra = F.array(*[F.struct(v.alias("v"), F.lit(False).alias("strip")) for v in raw_values])
        bare = F.concat(bare, extra)

    decoded = F.transform(bare, lambda x: F.struct(decode_entities(x["v"]).alias("d"), x["strip"].alias("strip")))
    return F.transform(decoded, lambda y: F.when(y["strip"], strip_unicode(y["d"])).otherwise(y["d"]))


# --- entities ---------------------------------------------------------------

# Windows-1252 meaning of numeric references 128-159, which pages use for
# punctuation; bytes the code page leaves undefined keep their code point.
def _cp1252(n: int) -> str:
    try:
        return bytes([n]).decode("cp1252")
    except UnicodeDecodeError:
        return chr(n)


_CP1252 = "".join(_cp1252(n) for n in range(128, 160))

# Every named reference of HTML5, as Python's standard library lists them,
# kept as one delimited text ("\x01name\x02char...") so that a lookup is a
# substring search instead of a literal map of a few thousand entries.
_NAMED = "".join(f"\x01{name}\x02{char}" for name, char in html.entities.html5.items()) + "\x01"


# Every HTML5 name, longest first: the longest name that prefixes the text
# after '&' is the reference ("&notin;" whole, "&copyx" as "&copy" + "x"),
# which is how Python's html.unescape reads it.
_ANY_NAME = "^(" + "|".join(sorted(html.entities.html5, key=lambda n: (-len(n), n))) + ")"

# Longest reference head looked at: '#x' and 8 hex digits, or a 32-letter name.
_HEAD = 40


def _after_amp(p: Column) -> Column:
    """Decode the reference at the start of ``p`` (the text after one '&').

    A short head of ``p`` is searched; only a numeric reference whose digits
    run past the head (which always decodes to U+FFFD) is read on all of
    ``p``.  The rest of ``p`` is copied once.
    """
    head = p.substr(1, _HEAD)
    long_run = head.rlike(rf"^#[xX]?[0-9a-fA-F]{{{_HEAD - 3},}}")
    src = F.when(long_run, p).otherwise(head)
    dec = F.regexp_extract(src, r"^#([0-9]+)", 1)
    hexd = F.regexp_extract(src, r"^#[xX]([0-9a-fA-F]+)", 1)
    name = F.regexp_extract(head, _ANY_NAME, 1)
    numeric_len = F.length(F.regexp_extract(src, r"^#(?:[xX][0-9a-fA-F]+|[0-9]+);?", 0))
    digits = F.when(dec != "", dec).otherwise(hexd)
    too_long = F.length(F.ltrim(digits, F.lit("0"))) > 7
    cp = F.when(too_long, F.lit(-1).cast("long")).when(dec != "", dec.try_cast("long")).otherwise(
        F.conv(hexd, 16, 10).try_cast("long")
    )
    # Control characters and noncharacters that a reference may not name
    # decode to nothing, as Python's html.unescape does.
    dropped = (
        cp.between(1, 8) | (cp == 11) | cp.between(14, 31) | (cp == 127)
        | cp.between(0xFDD0, 0xFDEF) | (F.pmod(cp, F.lit(0x10000)) >= 0xFFFE)
    )
    as_char = (
        F.when((cp <= 0) | (cp > 0x10FFFF) | cp.between(0xD800, 0xDFFF), F.lit("\ufffd"))
        .when(cp.between(128, 159), F.lit(_CP1252).substr((cp - 127).cast("int"), F.lit(1)))
        .when(dropped, F.lit(""))
        .otherwise(F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32"))
    )
    # One reference to the table: the lookup pattern is built from the name
    # (letters, digits and ';' only, so it needs no quoting).
    value = F.regexp_substr(F.lit(_NAMED), F.concat(F.lit("(?<=\x01"), name, F.lit("\x02)[^\x01]*")))

    def rest(n: Column) -> Column:
        return p.substr(n + 1, F.lit(1 << 30))

    return (
        F.when(numeric_len > 0, F.concat(as_char, rest(numeric_len)))
        .when(name != "", F.concat(value, rest(F.length(name))))
        .otherwise(F.concat(F.lit("&"), p))
    )


def decode_entities(s: Column) -> Column:
    """Decode character references in one pass (``&amp;lt;`` gives ``&lt;``).
    Used on text with its tags already removed, so nothing decoded can be
    read as markup."""
    pieces = F.split(s, "&")
    decoded = F.array_join(
        F.transform(pieces, lambda p, i: F.when(i == 0, p).otherwise(_after_amp(p))), ""
    )
    return F.when(F.instr(s, "&") > 0, decoded).otherwise(s)


# --- digits -----------------------------------------------------------------

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def ascii_digits(s: Column) -> Column:
    """Map full-width digits ０-９ to ASCII."""
    return F.translate(s, FULLWIDTH_DIGITS, ASCII_DIGITS)
