"""Column expressions that clean source values.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockrecon.config import DEFAULT_CLEANING, NULL_TEXT, Cleaning


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, cleaning: Cleaning = DEFAULT_CLEANING) -> Column:
    """Text with surrounding white space removed.

    A NULL reads ``"None"`` unless ``cleaning.null_as_text`` is off. ``F.trim`` removes
    only spaces, so the full white-space set is given to ``btrim``. That is slow, so only values
    that begin or end with white space go through it.
    """
    value = _col(c).cast("string")
    if cleaning.null_as_text:
        value = F.coalesce(value, F.lit(NULL_TEXT))
    spaces = list(cleaning.whitespace)
    padded = F.substr(value, F.lit(1), F.lit(1)).isin(spaces) | F.substr(value, F.lit(-1)).isin(spaces)
    return F.when(padded, F.btrim(value, F.lit(cleaning.whitespace))).otherwise(value)


def null_if_missing(c: Column | str, cleaning: Cleaning = DEFAULT_CLEANING) -> Column:
    """NULL when the (already cleaned) value is one of the missing-value tokens."""
    value = _col(c)
    return F.when(~value.isin(*cleaning.tokens), value)


def clean_lot(c: Column | str, cleaning: Cleaning = DEFAULT_CLEANING) -> Column:
    """A cleaned lot: stripped text, NULL when missing. ``n/a`` or ``NONE`` stay lots."""
    return null_if_missing(clean_text(c, cleaning), cleaning)


def coerce_quantity(c: Column | str) -> Column:
    """A quantity as a double: unparsable text, NULL and NaN all become 0."""
    value = _col(c).try_cast("double")
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def resolve_sku(alias: Column | str, item: Column | str,
                cleaning: Cleaning = DEFAULT_CLEANING) -> Column:
    """The WMS alias when it holds a value, else the ERP item number (both cleaned)."""
    return F.coalesce(null_if_missing(clean_text(alias, cleaning), cleaning),
                      clean_text(item, cleaning))


def fold_key(c: Column | str) -> Column:
    """Key as a case-insensitive, trailing-space-insensitive database compares it:
    trailing spaces removed, then each character lower-cased by itself. (Spark's ``lower``
    gives two letters another form by what stands around them: final sigma, dotted I.)"""
    return F.lower(F.translate(F.rtrim(_col(c)), "\u03a3\u0130", "\u03c3i"))
