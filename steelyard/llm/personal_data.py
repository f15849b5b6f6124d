"""Find personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything runs as Spark expressions. A pattern's matches and the text between
them give the place of every match: the places are running totals of their
lengths, so a text is never searched again for what was found.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Spans below this score are left out.
LEAST_SCORE = 0.5
#: Characters before and after a span in which words count as near, and what such a word adds to the score.
NEAR, NEARBY = 40, 0.3
#: Values whose running totals are added up one after another; longer lists are cut into blocks of so many.
BLOCK = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether 12 to 19 digits pass the Luhn check: from the right, every second digit counts double, less 9 if above 9."""
    def passes(digits: Column) -> Column:
        def add(total: Column, place: Column) -> Column:
            digit = F.substring(digits, place, F.lit(1)).cast("int")
            return total + F.when(place % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

        return F.when(F.length(digits).between(12, 19), F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0).otherwise(False)

    return _once(F.reverse(_digits(found)), passes)


def _mod97(found: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and A-Z read as 10 to 35, leaves 1 when divided by 97."""
    def passes(moved: Column) -> Column:
        def add(rest: Column, place: Column) -> Column:
            sign = F.ascii(F.substring(moved, place, F.lit(1)))
            return F.when(sign < 65, rest * 10 + sign - 48).otherwise(rest * 100 + sign - 55) % 97

        return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1

    plain = F.replace(found, F.lit(" "), F.lit(""))
    return _once(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, F.lit(1), F.lit(4))), passes)


def _small_parts(found: Column) -> Column:
    """Whether all parts between dots are at most 255."""
    value = lambda part: F.regexp_replace(part, "^0+", "")
    return F.forall(F.split(found, r"\."), lambda p: (F.length(value(p)) < 3) | ((F.length(value(p)) == 3) & (value(p) <= "255")))


def _digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda found: F.length(_digits(found)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, the check of a match, its score, and words that raise it when near.

    ``sign`` is a character without which a text can't hold this kind.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    sign: str = "[0-9]"


# The patterns never go back over what they took (``++``) and start only where a
# match could begin, so the search takes linear time on texts of any kind.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda found: F.lit(True), 0.7, "mail|contact|kontakt|correo|courriel", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.6, "ip|host|server|address|adresse"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", _luhn, 0.7, "card|visa|mastercard|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(9, 15), 0.6, "phone|tel|call|mobile|fax|telefon|móvil", r"\+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", _mod97, 0.7, "iban|account|konto|compte|cuenta|bank"),
    Kind("local_phone", r"(?<![0-9+().-])(?<![0-9+().-]\x20)\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9.-]|\x20[0-9])",
         _digit_count(8, 12), 0.3, "phone|tel|call|mobile|fax|telefon|móvil"),
]


def running_totals(values: Column) -> Column:
    """The sum of an array of longs up to each of its values.

    An array grows by copying, so the totals are built in blocks: those of the
    blocks first, then those within each block.
    """
    zero = F.lit(0).cast("long")

    def grow(totals: Column, value: Column) -> Column:
        return F.concat(totals, F.array(F.element_at(totals, -1) + value))

    def in_blocks(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, BLOCK))

    def totals(blocks: Column) -> Column:
        before = F.aggregate(F.transform(blocks, lambda block: F.aggregate(block, zero, lambda a, b: a + b)), F.array(zero), grow)
        inside = F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda block, start: F.slice(F.aggregate(block, F.array(start), grow), 2, BLOCK))
        return F.flatten(inside)

    return _once(values, lambda v: F.when(F.size(v) > 0, _once(in_blocks(v), totals)).otherwise(v))


def _spans(kind: Kind, order: int) -> Column:
    """The confirmed spans of one kind, from its matches ``found`` and the texts between them, ``gaps``."""
    found, gaps = F.col(f"found.{kind.name}"), F.col(f"gaps.{kind.name}")
    count = F.size(found)
    ends = running_totals(F.zip_with(F.slice(gaps, 1, count), found, lambda gap, match: (F.length(gap) + F.length(match)).cast("long")))
    near = F.zip_with(F.slice(gaps, 1, count), F.slice(gaps, 2, count), lambda a, b: F.concat(F.right(a, F.lit(NEAR)), F.lit(" "), F.left(b, F.lit(NEAR))))
    each = F.arrays_zip(found.alias("match"), ends.alias("end"), near.alias("near"))
    named = F.transform(each, lambda m: F.struct(
        (m["end"] - F.length(m["match"])).alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind.name).alias("kind"),
        (F.lit(kind.score) + F.when(m["near"].rlike(rf"(?i)\b(?:{kind.context})"), NEARBY).otherwise(0.0)).alias("score"), kind.valid(m["match"]).alias("valid")))
    return F.filter(named, lambda s: s["valid"] & (s["score"] >= LEAST_SCORE))


def with_spans(table: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the personal data of each whole text as an array of ``kind``, ``start``, ``end`` and ``score``.

    Spans count code points, from 0 and with an exclusive end, and are ordered by
    start, then as in ``KINDS``. Those of one kind never overlap: the leftmost
    match counts, and one that fails its check isn't tried again. A null or
    empty text has none. All other columns stay, whatever their names; one
    already named ``into`` is replaced.
    """
    whole = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    kept = [F.col(f"row.`{name}`").alias(name) for name in table.columns if name != into]
    rows = table.select(F.struct(*[F.col(f"`{name}`") for name in table.columns]).alias("row"))
    none = F.array().cast("array<string>")
    found = [F.when(whole.rlike(k.sign), F.regexp_extract_all(whole, F.lit(k.pattern), 0)).otherwise(none).alias(k.name) for k in KINDS]
    rows = rows.select("row", F.struct(*found).alias("found"))
    apart = [F.when(F.size(f"found.{k.name}") > 0, F.split(whole, k.pattern, -1)).otherwise(none).alias(k.name) for k in KINDS]
    rows = rows.select("row", "found", F.struct(*apart).alias("gaps"))
    spans = F.array_sort(F.concat(*[_spans(kind, order) for order, kind in enumerate(KINDS)]))
    return rows.select(*kept, F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                                    s["score"].alias("score"))).alias(into))


def listed(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
