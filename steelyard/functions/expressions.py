"""Display formats, defaults and business rules as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder shown for missing text in reports.
EM_DASH = "—"
# Currency sign of the shop's money amounts (Philippine peso).
PESO = "₱"
# Value-added tax applied to sales.
VAT_RATE = "0.12"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stock_status(stock: Column | str, reorder_level: Column | str) -> Column:
    """'Out of Stock' at or below zero, 'Low Stock' at or below the reorder level, else 'In Stock'."""
    s, r = _col(stock), _col(reorder_level)
    return (F.when(s <= 0, F.lit("Out of Stock"))
            .when(s <= r, F.lit("Low Stock"))
            .otherwise(F.lit("In Stock")))


def or_default(c: Column | str, default: Column | str) -> Column:
    """The value, or ``default`` when it is null or the empty string."""
    d = F.lit(default) if isinstance(default, str) else default
    return F.coalesce(F.nullif(_col(c), F.lit("")), d)


def padded_code(prefix: str, number: Column | str, width: int) -> Column:
    """``prefix`` + the number zero-padded to at least ``width`` digits (never truncated)."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", _col(number).cast("long")))


def money(x: Column | str) -> Column:
    """Peso sign, comma thousands separators and two places, halves rounded up; null is 0."""
    v = F.coalesce(_col(x), F.lit(0))
    return F.concat(F.lit(PESO), F.format_number(F.round(v, 2), 2))


def trimmed_number(x: Column | str) -> Column:
    """Comma-grouped with up to two places and trailing zeros dropped; null is 0."""
    v = F.coalesce(_col(x), F.lit(0))
    return F.call_function("format_number", F.round(v, 2), F.lit("#,##0.##"))


def general_number(x: Column | str) -> Column:
    """Six significant digits as in C's ``%g`` with trailing zeros and point dropped.

    Java's ``%g`` keeps trailing zeros (4.5 -> ``4.50000``) where C drops them,
    so the mantissa is trimmed afterwards; ``1234567`` gives ``1.23457e+06``.
    """
    s = F.format_string("%g", _col(x).cast("double"))
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    return F.regexp_replace(s, r"\.(e|$)", "$1")


def relabel(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace values found in ``mapping``; others pass through unchanged."""
    col = _col(c)
    out = None
    for k, v in mapping.items():
        out = (F.when(col == k, F.lit(v)) if out is None else out.when(col == k, F.lit(v)))
    return out.otherwise(col) if out is not None else col


def month_label(d: Column | str) -> Column:
    """English three-letter month abbreviation, e.g. 'Jan'."""
    return F.date_format(_col(d), "MMM")


def compact_money(x: Column | str, million_places: int = 2) -> Column:
    """Peso amounts shortened for page headers: millions as 'M', thousands as 'K' (1 place)."""
    v = _col(x)
    return (F.when(v >= 1_000_000, F.concat(F.lit(PESO), F.format_string(f"%.{million_places}f", v / 1_000_000),
                                            F.lit("M")))
            .when(v >= 1_000, F.concat(F.lit(PESO), F.format_string("%.1f", v / 1_000), F.lit("K")))
            .otherwise(money(v)))


def initials(name: Column | str) -> Column:
    """Upper-cased first letters of the first two words; '?' without a name."""
    words = F.filter(F.split(F.coalesce(_col(name), F.lit("")), r"\s+"), lambda w: w != "")
    letters = F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), "")
    out = F.substring(F.upper(letters), 1, 2)
    return F.when(out == "", F.lit("?")).otherwise(out)


def short_name(name: Column | str) -> Column:
    """The name without a parenthesised part, e.g. 'Anchor Bolt (local)' -> 'Anchor Bolt'."""
    return F.regexp_replace(_col(name), r"\s*\(.*\)", "")


def month_title(d: Column | str) -> Column:
    """Full month and year, e.g. 'July 2026'."""
    return F.date_format(_col(d), "MMMM yyyy")


def to_payload(*cols: str) -> Column:
    """The given columns nested as one JSON object string."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
