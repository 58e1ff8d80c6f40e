"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a column expression, so texts never leave the JVM. A pattern is applied twice, for
the matches and for the text between them; running sums of their lengths give the positions.
The patterns use possessive repeats and look-behinds only to stay linear on long runs of letters
or digits; they match what the plain forms match. An IBAN ends where the length that its country
prescribes is reached, whatever follows it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslens.llm.frames import let

_LOCAL = "A-Za-z0-9._%+-"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT = 48  # characters on either side of a match that may hold context words
_NEIGHBOURS = CONTEXT // 4  # matches within that reach; none is shorter than 4 characters
ACCEPTED = 0.5

IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """IBANs of the length of their country; of other countries, as long as capitals and digits go on.

    A blank inside may not be followed by a whole IBAN, so a code like ``AB12`` before one doesn't swallow it.
    """
    def of_known_length(sign: str) -> str:
        return "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:{sign}){{{length - 4}}}+"
                        for length, countries in IBAN_LENGTHS.items())
    whole = rf"(?:{of_known_length(r'\x20?+[A-Z0-9]')})(?![A-Za-z0-9])"
    sign = rf"(?:\x20(?!{whole}))?+[A-Z0-9]"
    known = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    return (rf"(?<![A-Za-z0-9])(?:{of_known_length(sign)}|(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:{sign}){{11,30}}+)"
            r"(?![A-Za-z0-9])")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: where it may be, and what speaks for it."""

    name: str
    pattern: str
    score: float  # by the pattern alone
    valid: str = ""  # name of the validator; a match that fails it is dropped
    context: str = ""  # words nearby that add 0.4


KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, "ip"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9]){15,}+", 0.8, "luhn", r"card|visa|credit|carte|karte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone", r"phone|call|tel|fax|mobile|handy"),
    Kind("iban", _iban_pattern(), 0.7, "mod97", r"iban|account|konto|compte|cuenta"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.2, "",
         r"ssn|social.security|national.id|tax.id"),
)
#: Found by their patterns and checks alone, whatever stands nearby.
BASE_KINDS = ("email", "ip", "card", "phone")


def luhn_valid(digits: Column) -> Column:
    """Luhn's check of a string of digits."""
    def add(total, k):
        digit = F.substring(digits, -k, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(k % 2 == 1, digit).otherwise(doubled % 10 + F.when(doubled > 9, 1).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(code: Column) -> Column:
    """The ISO 7064 check of an IBAN without blanks."""
    turned = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))
    def add(rest, k):
        point = F.ascii(F.substring(turned, k, F.lit(1)))
        return F.when(point < 58, (rest * 10 + point - 48) % 97).otherwise((rest * 100 + point - 55) % 97)
    return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), add) == 1


def _valid(kind: Kind, match: Column) -> Column:
    plain = F.regexp_replace(match, r"[^0-9A-Z]", "")
    if kind.valid == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind.valid == "luhn":
        return let(plain, lambda d: F.when(F.length(d) <= 19, luhn_valid(d)).otherwise(False))
    if kind.valid == "phone":
        return F.length(plain).between(8, 15)
    if kind.valid == "mod97":
        return let(plain, mod97_valid)
    return F.lit(True)


def _score(kind: Kind, around: Column) -> Column:
    near = F.lower(around).rlike(kind.context) if kind.context else F.lit(False)
    return F.lit(kind.score) + F.when(near, 0.4).otherwise(0.0)


def _running_sum(values: Column) -> Column:
    """Running sums of an array of integers, by doubling steps."""
    steps = F.filter(F.expr(_POWERS), lambda s: s < F.size(values))
    return F.aggregate(steps, values, lambda sums, step: F.transform(
        sums, lambda x, i: x + F.coalesce(F.when(i >= step, F.get(sums, i - step)), F.lit(0))))


_POWERS = "array(" + ", ".join(str(1 << k) for k in range(31)) + ")"
_PIECE = "array<struct<before:string,match:string>>"
_PLACED = "array<struct<before:string,match:string,around:string>>"
_SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def _with_surroundings(kind: Kind, pieces: Column) -> Column:
    """The pieces with ``around``: the ``CONTEXT`` characters on either side of the match, other matches included.

    They are put together from the ends of the nearest pieces, so a text of many matches takes linear time.
    """
    if not kind.context:
        return F.transform(pieces, lambda p: F.struct(p.before, p.match, F.lit(""))).cast(_PLACED)
    reach = F.lit(CONTEXT)
    ends = F.transform(pieces, lambda p: let(F.concat(p.before, F.coalesce(p.match, F.lit(""))), lambda whole: F.struct(
        F.left(whole, reach).alias("head"), F.right(whole, reach).alias("tail"))))

    def around(ends, p, i):
        first = F.greatest(i - _NEIGHBOURS, F.lit(0))
        before = F.concat(F.array_join(F.slice(ends.tail, first + 1, i - first), ""), F.right(p.before, reach))
        after = F.array_join(F.slice(ends.head, i + 2, _NEIGHBOURS + 1), "")
        return F.concat(F.right(before, reach), F.lit("\n"), F.left(after, reach))
    return let(ends, lambda ends: F.transform(pieces, lambda p, i: F.struct(p.before, p.match, around(ends, p, i)))
               .cast(_PLACED))


def _pieces(text: Column, kind: Kind, use, none: Column) -> Column:
    """``use(pieces)`` of the matches with the text before and around each, or ``none`` without a match.

    The last piece is the text after all matches; its match is null.
    """
    return let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.arrays_zip(F.split(text, kind.pattern, -1), found).cast(_PIECE), lambda pieces: let(
            _with_surroundings(kind, pieces), use))).otherwise(none))


def _accepted(kind: Kind, piece: Column) -> Column:
    return F.when(piece.match.isNull(), False).otherwise(
        _valid(kind, piece.match) & (_score(kind, piece.around) >= ACCEPTED))


def spans_of_kind(text: Column, kind: Kind) -> Column:
    """Accepted spans of one kind in order: kind, start, end (code points, end exclusive), score."""
    def located(pieces):
        lengths = F.transform(pieces, lambda p: F.length(p.before) + F.coalesce(F.length(p.match), F.lit(0)))
        return let(_running_sum(lengths), lambda ends: F.filter(F.transform(pieces, lambda p, i: F.when(
            _accepted(kind, p), F.struct(F.lit(kind.name).alias("kind"), (ends[i] - F.length(p.match)).alias("start"),
                                         ends[i].alias("end"), _score(kind, p.around).alias("score")))),
            lambda span: span.isNotNull()).cast(_SPAN))
    return _pieces(text, kind, located, F.array().cast(_SPAN))


def personal_data(text: Column) -> dict[str, Column]:
    """Spans of every kind, by name. A null text is an empty one. Spans of different kinds may overlap."""
    text = F.coalesce(text, F.lit(""))
    return {kind.name: spans_of_kind(text, kind) for kind in KINDS}


def redact(text: Column, kind: Kind) -> Column:
    """The text with each accepted match of ``kind`` replaced by its name in brackets; null stays null."""
    return let(text, lambda text: _pieces(text, kind, lambda pieces: F.array_join(F.transform(pieces, lambda p: F.concat(
        p.before, F.when(_accepted(kind, p), F.lit(f"[{kind.name.upper()}]")).otherwise(F.coalesce(p.match, F.lit(""))))),
        ""), text))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
