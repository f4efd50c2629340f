"""Read well-formed markup in few matches.

Most listing blocks are written as they should be: each element has its own
end tag, in the right order.  Such a block can be found in one match, whatever
stands around it, and several of its parts can be read in one further match.
Every function here says when markup is of another form, and callers then read
it by the general rules of :mod:`roomflow.functions.markup`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomflow.functions import markup as M

# Stands before each part that parts() took from an element.
PART = "\x02"
# Stands before a part whose white space is kept.
KEPT = "\x03"
# Levels of elements inside a block that are followed.
_LEVELS = 16

# A tag's attributes: quotes stand around whole values only, and no value holds "<" or ">".
_ATTRS = r"""(?:[^<>"'=]++|=\s*+(?:"[^"<>]*+"|'[^'<>]*+'|(?=[^\s"'<>])))*+"""
# Text, tags without content, and readings, whose text counts for nothing.
_LEAF = (
    rf"[^<]++|<(?:!>|(?:{'|'.join(M.VOID)})(?=[\s/>]){_ATTRS}>"
    rf"|rt(?=[\s>]){_ATTRS}(?<!/)>[^<]*+</rt>|rp(?=[\s>]){_ATTRS}(?<!/)>[^<]*+</rp>)"
)


# A page up to the end of its first title, one without references or tags.
PLAIN_TITLE = rf"(?i)\A(?:[^<]++|<(?!(?:title|script|style)[\s/>]|!--)[/!]?[a-z]{_ATTRS}>)*+<title>([^<&]*+)</title>"


def _content() -> str:
    """Pattern of well-formed content, whose groups have the numbers from 1 on."""
    pattern = f"(?:{_LEAF})*+"
    for group in range(_LEVELS, 0, -1):
        element = rf"<(?!(?:rt|rp|template)[\s/>])([a-z][a-z0-9]*+)(?=[\s>]){_ATTRS}(?<!/)>{pattern}</\{group}>"
        pattern = f"(?:{_LEAF}|{element})*+"
    return pattern


# An attribute other than the class.
_OTHER = r"""[\s/]++(?!class[\s=])[^\s/<>"'=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'<>]++))?+"""


def classed(tag: str, cls: str) -> str:
    """Pattern of the name of a tag whose class attribute holds ``cls``."""
    c = rf"(?-i:\Q{cls}\E)"
    values = rf""""(?:[^"]*?{M.WS})?{c}(?=[ \t\n\f\r"])|'(?:[^']*?{M.WS})?{c}(?=[ \t\n\f\r'])|{c}(?=[ \t\n\f\r/>])"""
    return rf"{tag}(?=(?:{_OTHER})*+[\s/]++class\s*+=\s*+(?:{values}))"


@lru_cache(maxsize=None)
def block_pattern(tag: str, cls: str) -> str:
    return rf"(?i)<{classed(tag, cls)}{_ATTRS}(?<!/)>{_content()}</{tag}>"


def _flat(tag: str) -> str:
    """Pattern of content without another element of the tag."""
    return rf"(?:[^<]++|<(?!/?{tag}[\s/>]))*+"


def _named(fragment: Column, cls: str) -> Column:
    """How often a class is named."""
    return F.size(F.regexp_extract_all(fragment, F.lit(rf"""\Q{cls}\E(?<=[\s"'=]\Q{cls}\E)(?=[\s"'/>])"""), 0))


def irregular(found: Column) -> Column:
    """Elements found by the general rules, marked so that none of their parts is read by a pattern of this module."""
    return F.transform(found, lambda e: F.concat(F.lit(KEPT), e))


def blocks(page: Column, tag: str, cls: str, other: Callable[[Column], Column]) -> Column:
    """Elements of a class on a page without noise, or ``other(page)`` where the page is not well-formed enough:
    each element found names the class once, and nothing else may name it."""
    has = lambda text, part: F.contains(text, F.lit(part))
    # An element inside a quoted value is none.  It can only hold quotes of the other kind.
    quoted = lambda found: has(page, "'") | F.exists(found, lambda e: ~has(e, '"'))
    hidden = lambda found: quoted(found) & page.rlike(r"""=\s*+(?:"[^"<]*+<|'[^'<]*+<)""")
    regular = lambda found: (F.size(found) == _named(page, cls)) & ~has(page, PART) & ~has(page, KEPT) & ~hidden(found)
    found = F.regexp_extract_all(page, F.lit(block_pattern(tag, cls)), F.lit(0))
    return M.once(found, lambda f: F.when(regular(f), f).otherwise(other(page)))


def rows(block: Column, tag: str, cls: str, other: Callable[[Column], Column]) -> Column:
    """Elements of a class in a well-formed block, or ``other(block)`` where they hold others of their tag."""
    inner = F.transform(F.split(block, f"</{tag}>"), lambda r: F.concat(F.lit(f"<{tag}"), F.substring_index(r, f"<{tag}", -1), F.lit(f"</{tag}>")))
    found = F.filter(inner, lambda r: r.rlike(rf"(?i)\A<{classed(tag, cls)}"))
    regular = lambda f: ~block.startswith(KEPT) & (F.size(f) == _named(block, cls))
    return M.once(found, lambda f: F.when(regular(f), f).otherwise(other(block)))


def _at(tag: str, cls: str) -> str:
    """Pattern of the first naming of a class, up to its end, and a test that it stands in a tag of the usual form.

    It starts with the plain name, which is found without a look at every character.
    """
    c = rf"\Q{cls}\E"
    return rf"""{c}(?=[\s"'/>])(?<=[\s"'=]{c})(?:(?<=<{tag} class="(?:[^"<>]{{0,60}}[ \n])?{c})[^"<>]*+\""""


def part(fragment: Column, tag: str, cls: str, inner: str | None = None, group: int = 1) -> Column:
    """Content of the first element of a class after a ">", or an empty text where it has another form."""
    inner = inner or rf"({'>'}{_flat(tag)})</{tag}>"
    return F.regexp_extract(fragment, rf"{_at(tag, cls)}[^<>]*+{inner})?+", group)


def value(fragment: Column, tag: str, cls: str, name: str) -> Column:
    """Value of an attribute that follows the class, after its opening quote, or an empty text."""
    other = rf"""\s++(?!{name}[\s=])[a-z][a-z0-9_:-]*+(?:="[^"<>]*+")?+"""
    return F.regexp_extract(fragment, rf"""{_at(tag, cls)}(?:{other})*+\s++{name}=("[^"<>]*+)")?+""", 1)


def nth(fragment: Column, tag: str, n: int) -> Column:
    """Content of the n-th element of a tag after a ">", or an empty text where it has another form."""
    return F.regexp_extract(fragment, rf"(?i)\A(?:(?:[^<]++|<(?!{tag}[\s/>]))*+<{tag}){{{n}}}[^<>]*+(>{_flat(tag)})</{tag}>", 1)


def joined(parts: list[Column]) -> Column:
    """Parts in one text, each after a PART."""
    return F.concat(*[x for p in parts for x in (F.lit(PART), p)])


def complete(parts: Column) -> Column:
    """Whether no part of a joined text is empty."""
    return ~F.contains(parts, F.lit(PART + PART)) & ~F.endswith(parts, F.lit(PART)) & ~F.endswith(parts, F.lit(KEPT))


_EDGES = rf"(?U)(?<={PART})>[\s\x1c-\x1f]*+|[\s\x1c-\x1f]++(?={PART})"


def part_texts(parts: Column) -> Column:
    """Texts of joined parts, with what stands before the first."""
    bare = M.once(parts, lambda j: F.when(F.contains(j, F.lit("<")), M.without_tags(j)).otherwise(j))
    decoded = M.once(bare, M.decode_entities)
    return F.split(F.regexp_replace(decoded, _EDGES, ""), PART)
