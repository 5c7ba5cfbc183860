"""Scalar column helpers: cleaning, naming, four-decimal arithmetic, delimiters.

All helpers return Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that each text format uses as a delimiter; a name holding one
# of them would corrupt that format, so writers refuse it.
DELIMITERS: dict[str, tuple[str, ...]] = {
    "mentions": (" ",),
    "pair_counts": ("<", ">", ",", "\t"),
    "adjacency": ("\t", ",", "|", "[", "]"),
    "rank_state": ("\t", ",", "|", "#"),
    "labels": ("\t",),
    "ranking": ("\t",),
    "communities": ("\t", "|"),
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c: str | Column) -> Column:
    """Remove one trailing carriage return (files saved with CRLF)."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_one_bom(c: str | Column) -> Column:
    """Remove one leading U+FEFF byte-order mark."""
    c = _col(c)
    return F.when(c.startswith("\ufeff"), c.substr(F.lit(2), F.length(c))).otherwise(c)


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode White_Space (tabs, CR, U+3000, ...).

    Spark's ``trim`` removes only spaces, so a regular expression over the
    Unicode White_Space property does the work.
    """
    return F.regexp_replace(_col(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def source_name(path: str | Column) -> Column:
    """Source of a text file: its last path segment cut before the first dot."""
    return F.substring_index(F.substring_index(_col(path), "/", -1), ".", 1)


def half_up_units(num: str | Column, den: str | Column, units: int = 10000) -> Column:
    """``round_half_up(units * num / den)`` in exact integer arithmetic.

    With ``units=10000`` this is a count share in four-decimal units:
    ``floor((2*units*num + den) / (2*den))``; both inputs are non-negative.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    return F.floor((F.lit(2 * units) * num + den) / (F.lit(2) * den)).cast("long")


def fixed4(units: str | Column) -> Column:
    """Format an integer number of 0.0001 units with exactly four decimals."""
    u = _col(units).cast("long")
    return F.concat(
        (u / 10000).cast("long").cast("string"),
        F.lit("."),
        F.lpad((u % 10000).cast("string"), 4, "0"),
    )


def check_no_delimiter(c: str | Column, fmt: str, what: str = "name") -> Column:
    """Pass the value through, or fail the job if it holds a delimiter of ``fmt``."""
    c = _col(c)
    bad = None
    for ch in DELIMITERS[fmt]:
        hit = F.instr(c, ch) > 0
        bad = hit if bad is None else (bad | hit)
    return F.when(
        bad,
        F.raise_error(F.concat(F.lit(f"{what} holds a delimiter of the {fmt} format: "), c)),
    ).otherwise(c)
