"""Numbers from listing display texts: yen amounts, areas, floors, ages.

Texts are trimmed of Unicode white space and full-width digits are mapped to
ASCII first.  A text that fits no rule gives null; parsing never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomflow.functions.markup import ascii_digits, strip_unicode

# Display markers of the listing site.
MAN_YEN = "万円"        # ten thousand yen
YEN = "円"
FLOOR = "階"            # floor, as in 3階
BASEMENT = "B"          # basement floor prefix, as in B1階
NEW_BUILD = "新築"      # newly built
AGE_PREFIX = "築"       # built ... years ago, as in 築12年
AGE_SUFFIX = "年"
ONE_STOREY = "平屋"     # single-storey house
STOREYS = "階建"        # storeys, as in 5階建
UNDERGROUND = "地下"    # underground floors, as in 地下1地上5階建
ABOVE_GROUND = "地上"
BUS = "バス"
WALK = "歩"
MINUTES = "分"


def normalised(text: Column) -> Column:
    return ascii_digits(strip_unicode(text))


def money_yen(text: Column) -> Column:
    """'-' gives 0; 'X万円' gives X*10000 rounded half up; 'N円' (commas
    allowed) gives N."""
    t = normalised(text)
    man = F.regexp_extract(t, rf"^([0-9]+(?:\.[0-9]+)?){MAN_YEN}$", 1)
    yen = F.regexp_extract(t, rf"^([0-9][0-9,]*){YEN}$", 1)
    man_value = F.round(man.try_cast("decimal(30,10)") * F.lit(10000), 0).try_cast("long")
    yen_value = F.regexp_replace(yen, ",", "").try_cast("long")
    return (
        F.when(t == "-", F.lit(0).cast("long"))
        .when(man != "", man_value)
        .when(yen != "", yen_value)
    )


def area_m2(text: Column) -> Column:
    t = normalised(text)
    return F.regexp_extract(t, r"^([0-9]+(?:\.[0-9]+)?)m2$", 1).try_cast("double")


def floor_no(text: Column) -> Column:
    t = normalised(text)
    below = F.regexp_extract(t, rf"^{BASEMENT}([0-9]+){FLOOR}$", 1)
    above = F.regexp_extract(t, rf"^([0-9]+)(?:-[0-9]+)?{FLOOR}$", 1)
    return F.when(below != "", -below.try_cast("int")).when(above != "", above.try_cast("int"))


def age_years(text: Column) -> Column:
    t = normalised(text)
    n = F.regexp_extract(t, rf"^{AGE_PREFIX}([0-9]+){AGE_SUFFIX}$", 1)
    return F.when(t == NEW_BUILD, F.lit(0)).when(n != "", n.try_cast("int"))


def building_floors(text: Column) -> Column:
    t = normalised(text)
    n = F.regexp_extract(t, rf"^(?:{UNDERGROUND}[0-9]+{ABOVE_GROUND})?([0-9]+){STOREYS}$", 1)
    return F.when(t == ONE_STOREY, F.lit(1)).when(n != "", n.try_cast("int"))


def station_parts(raw: Column) -> dict[str, Column]:
    """Railway line, station, bus and walking minutes of one station entry."""
    slash = F.instr(raw, "/")
    line = F.when(slash > 0, F.substring_index(raw, "/", 1))
    rest = F.when(slash > 0, raw.substr(slash + 1, F.lit(1 << 30))).otherwise(raw)
    station = F.regexp_extract(rest, "^([^ 　]*)", 1)
    digits = ascii_digits(raw)
    bus = F.regexp_extract(digits, rf"{BUS}([0-9]+){MINUTES}", 1)
    walk = F.regexp_extract(digits, rf"(?s).*{WALK}([0-9]+){MINUTES}", 1)
    return {
        "line": line,
        "station": station,
        "bus_min": F.when(bus != "", bus.try_cast("int")),
        "walk_min": F.when(walk != "", walk.try_cast("int")),
    }
