"""String helpers: file keys, capitalisation, zero padding and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_key(urn: Column) -> Column:
    """A URN made safe as a file name: every ':' becomes '_'."""
    return F.translate(urn, ":", "_")


def folder_key(urn: Column) -> Column:
    """A URN made safe as a folder name: every ':' becomes '.'."""
    return F.translate(urn, ":", ".")


def first_upper(col: Column) -> Column:
    """Upper-case the first character only; the rest is kept ('mcDonald' -> 'McDonald')."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))


def zero_pad(number: Column, width: Column | int) -> Column:
    """Left-pad a number with zeros to ``width`` digits, never truncating a longer number."""
    text = number.cast("string")
    w = width if isinstance(width, Column) else F.lit(width)
    return F.lpad(text, F.greatest(w, F.length(text)), "0")


def csv_field(col: Column) -> Column:
    """One CSV field: empty for NULL; wrapped in double quotes, inner quotes doubled, when it holds a comma, quote or
    line break; otherwise unchanged (spaces kept)."""
    text = col.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_line(*cols: Column) -> Column:
    """A CSV line from columns (no line terminator)."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
