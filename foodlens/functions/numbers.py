"""Parsing numbers written as text in published tables."""

from pyspark.sql import Column, functions as F

# A plain decimal numeral: digits with an optional fractional part, or a
# fraction written with a leading point.
_DECIMAL = r"^[0-9]+(\.[0-9]*)?$|^\.[0-9]+$"
_SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_text(col: Column, signed: bool = True) -> Column:
    """Text holding a decimal numeral as a double; anything else gives null.

    The pattern guard keeps ``nan``, ``inf`` and ``1d`` (which a cast would
    accept) out, and makes the result independent of ANSI mode.
    """
    pattern = _SIGNED_DECIMAL if signed else _DECIMAL
    return F.when(col.rlike(pattern), col.cast("double"))


def grouped_number(col: Column) -> Column:
    """``"14,625,723"`` -> 14625723; blank -> null.

    Thousands separators are removed and the rest must be a whole number;
    anything else raises, as a corrupt count should stop a publishing job.
    """
    cleaned = F.nullif(F.trim(F.regexp_replace(col, ",", "")), F.lit(""))
    return cleaned.cast("bigint")


def censored_number(col: Column) -> Column:
    """``"<2.5"`` -> 2.5, ``"13"`` -> 13.0; other text (``n.r.``) -> null."""
    return decimal_text(F.trim(F.regexp_replace(col, "<", "")))


def lenient_number(col: Column, strip_sign: bool = True) -> Column:
    """Remove thousands commas (and, by default, every hyphen), then parse.

    With ``strip_sign=True`` a hyphen is removed wherever it stands, so
    ``-3.2`` reads 3.2 and ``--`` becomes blank; that is how the outlook
    extract has always been read.  ``strip_sign=False`` keeps a leading sign.
    """
    text = F.regexp_replace(col, ",", "")
    if strip_sign:
        text = F.regexp_replace(text, "-", "")
        return decimal_text(text, signed=False)
    return decimal_text(text, signed=True)


def whole_number(col: Column) -> Column:
    """Text of an optionally signed whole number as bigint; other text and numbers out
    of range give null."""
    return F.when(col.rlike(r"^-?[0-9]+$"), col.try_cast("bigint"))
