"""Numbers that arrive in more than one shape.

Document fields whose type changed between writes are stored as a tagged
number, ``struct<integer long, float double, string string, provided string>``.
The ledger reads the first filled member in a chosen order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A plain decimal number: optional sign, digits, at most one point, optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: Deposit amounts typed by people: optional minus, digits, at most one point.
AMOUNT_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def safe_double(text: Column, pattern: str = NUMERIC_TEXT) -> Column:
    """Text to double, or NULL when the text is not a plain number.

    Spark's own ``try_cast`` accepts forms such as ``12d``; the pattern keeps
    only what a warehouse ``SAFE_CAST`` would accept. Only spaces are
    trimmed, and the pattern must match the whole remaining text (to the end of input,
    so a trailing line break is not a number either).
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast("double"))


def parse_amount_text(text: Column) -> Column:
    """An amount typed as text: after trimming, ``-``, digits and one ``.``; else NULL."""
    return safe_double(text, AMOUNT_TEXT)


def tagged_number(col: Column, order: tuple[str, ...] = ("integer", "float")) -> Column:
    """The first non-NULL member of a tagged number, in ``order``, as a double."""
    parts = []
    for member in order:
        field = col.getField(member)
        parts.append(safe_double(field) if member == "string" else field.cast("double"))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def tagged_number_of(df: DataFrame, name: str, order: tuple[str, ...] = ("integer", "float")) -> Column:
    """Like :func:`tagged_number`, but also accepts a column stored as a plain number."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, StructType):
        return tagged_number(F.col(name), order)
    return F.col(name).cast("double")
