"""Personal data in texts: regular expressions propose, checksums confirm, nearby words decide.

Every kind of data has a pattern, a range for its number of digits, possibly a
checksum, and a score for what passes them.  Words near a span that go with
its kind raise the score, and spans of ``least_score`` or more are returned.
E-mail and IP addresses, card numbers and international phone numbers count on
their own; account numbers need their checksum; national phone and social
security numbers need a word that says what they are.

All of it is column expressions, so whole texts are read where they lie and
nothing is shuffled.  Null and empty texts have no spans; repeated rows are
reported as often as they stand in the input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import tables

_NEAR = 48  # code points before a span, and half as many after it, that may hold a word of its context
_RAISED = 0.4  # what such a word adds to the score
_PIECE = 256


def luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right counts double."""
    doubled = F.lit("0246813579")  # the digit sums of twice 0 to 9
    value = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    counted = lambda i: F.when(i % 2 == 1, value(i)).otherwise(F.substring(doubled, value(i) + 1, F.lit(1)).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + counted(i)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an IBAN leaves 1 when divided by 97: its first four characters go last, and letters count from A = 10."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    rest = lambda total, c: F.when(value(c) < 10, total * 10 + value(c)).otherwise(total * 100 + value(c)) % 97
    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), rest) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    sign: str  # a pattern that all texts with such data match, quick to test
    score: float
    context: str  # words that go with it
    digits: tuple[int, int] = (0, 1 << 30)
    valid: Callable[[Column], Column] | None = None


_PHONE_WORDS = r"phone|mobile|cell|call|fax|tel|fon|telefon\w*|téléphone|teléfono|anruf\w*|appele\w*|llam\w+"
# Where a pattern starts with a run of characters, only the run's first place is
# tried, and runs are never given back: long runs then take no longer than others.
BASE = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", 0.9, r"e-?mail|mail|contact|write|address",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]", 0.6, r"ip|host|server|address|login",
        valid=lambda s: F.forall(F.split(s, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3)
        & F.forall(F.split(s, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(0)) <= 255),
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9]", 0.7, r"card|credit|debit|visa|mastercard|karte|carte|tarjeta", (14, 19), luhn),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, _PHONE_WORDS, (10, 15)),
)
# Words in capitals after an account number are not part of it: groups after a space need a digit.
_GROUP = r"(?: (?=[A-Z]*[0-9]))?"
FURTHER = (
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}} ?[A-Z0-9]{{4}}(?:{_GROUP}[A-Z0-9]{{4}}){{1,6}}(?:{_GROUP}[A-Z0-9]{{1,3}})?(?![A-Za-z0-9])",
        "[A-Z]{2}[0-9]{2}", 0.8, r"iban|account|bank|konto|compte|cuenta", valid=mod_97,
    ),
    Kind(
        "national_phone",
        r"(?<![\w@.%+/-]|\+[0-9 ().-]{1,20}|[0-9][ )])\(?[0-9]{2,5}\)?(?:[ /-][0-9]{2,5}){1,4}+(?![ /-]?[0-9]|[.,]?[\w@%+-])",
        "[0-9][)]?[ /-][0-9]", 0.3, _PHONE_WORDS, (7, 12),
    ),
    Kind(
        "social_security",
        r"(?<![\w.-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        "[0-9]-[0-9]", 0.3, r"ssn|social security|taxpayer",
    ),
)


def _running_sums(values: Column) -> Column:
    """Sums of an array's first one, two, ... values.

    An array grows by copying, so sums are taken within pieces first.
    """
    zero, last = F.lit(0).cast("long"), lambda a: F.element_at(a, -1)
    piece = lambda k: F.slice(values, k * _PIECE + 1, _PIECE)
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _PIECE)), piece)
    within = F.transform(pieces, lambda p: F.aggregate(F.slice(p, 2, _PIECE), F.array(F.get(p, 0)), lambda a, x: F.array_append(a, last(a) + x)))
    start = F.struct(zero.alias("total"), F.array().cast("array<array<bigint>>").alias("sums"))
    add = lambda a, p: F.struct((a["total"] + last(p)).alias("total"), F.array_append(a["sums"], F.transform(p, lambda x: x + a["total"])).alias("sums"))
    return F.flatten(F.aggregate(within, start, add)["sums"])


def _scored(kind: Kind, place: int) -> Column:
    """Spans of one kind with their scores, from its ``matches`` and their ``ends``, and the text ``between`` them."""
    digits = lambda s: F.regexp_replace(s, "[^0-9]", "")

    def span(match: Column, i: Column) -> Column:
        around = F.concat_ws(" ", F.right(F.get("between", i), F.lit(_NEAR)), F.left(F.get("between", i + 1), F.lit(_NEAR // 2)))
        raised = F.when(around.rlike(rf"(?iu)(?<!\w)(?:{kind.context})(?!\w)"), _RAISED).otherwise(0.0)
        counts = F.length(digits(match)).between(*kind.digits)
        if kind.valid:
            counts = F.when(counts, kind.valid(digits(match) if kind.valid is luhn else match)).otherwise(False)
        end = F.get("ends", i)
        return F.struct(
            (end - F.length(match)).alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind.name).alias("kind"),
            F.when(counts, F.least(F.lit(1.0), F.lit(kind.score) + raised)).otherwise(0.0).alias("score"),
        )

    return F.transform("matches", span)


def personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = BASE + FURTHER, least_score: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans``: ``kind``, ``start``, ``end`` (code points, end exclusive) and ``score``, by place in the text.

    Of each kind the leftmost matches that do not overlap are looked at; those of different kinds may overlap.
    """
    found, spans = docs.select("doc_id", "text"), []
    for place, kind in enumerate(kinds):
        name = f"spans_{place}"
        found = found.withColumn("matches", F.when(F.col("text").rlike(kind.sign), F.regexp_extract_all("text", F.lit(kind.pattern), 0)))
        some = F.size("matches") > 0
        found = found.withColumn("between", F.when(some, F.split("text", kind.pattern)))
        steps = F.transform("matches", lambda m, i: (F.length(m) + F.length(F.get("between", i))).cast("long"))
        found = found.withColumn("steps", F.when(some, steps)).withColumn("ends", F.when(some, _running_sums(F.col("steps"))))
        good = F.filter(_scored(kind, place), lambda s: s["score"] >= least_score)
        found = found.withColumn(name, F.when(some, good)).drop("matches", "between", "steps", "ends")
        spans.append(F.coalesce(name, F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string,score:double>>")))
    ordered = F.sort_array(F.concat(*spans))
    plain = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    return found.select("doc_id", plain.alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold personal data, and how much of each common kind."""
    found = personal_data(tables.read(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    names = [k.name for k in BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(names))
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", *map(count, names), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
