"""Scalar attributes of JSON text.

Event properties arrive as JSON text. They are parsed once per row into a
``VARIANT`` and each attribute is read from it. An attribute is returned as
text: a string without quotes, a number exactly as written, ``true`` or
``false``. It is NULL when the document is missing or not valid JSON, or the
key is missing, null, an object or an array.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_properties(text: Column) -> Column:
    """The document as a ``VARIANT``; NULL when the text is not one valid JSON value.

    The parser stops after the first value, so the text is parsed inside an
    array and checked inside an object: text that follows a value breaks one
    of the two. Repeated keys are valid JSON (see the session settings).
    """
    whole = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(whole, F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[0]", "variant"))


#: Levels of nesting that are skipped when a top-level number is looked up in the text.
NESTING = 6


def _top_level_number(key: str) -> str:
    """Pattern of the number at a top-level key, past members with nested values."""
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    nested = rf'(?:{string}|[^"\[\]{{}}]++)*+'
    for _ in range(NESTING - 1):
        nested = rf'(?:{string}|[^"\[\]{{}}]++|[\[{{]{nested}[\]}}])*+'
    own = '"' + re.escape(key) + r'"\s*+:\s*+'
    member = rf'{string}\s*+:\s*+(?:{string}|[\[{{]{nested}[\]}}]|[^",\[\]{{}}]++)\s*+,\s*+'
    return rf"^\s*+\{{\s*+(?:(?!{own}){member})*+{own}(-?[0-9][0-9.eE+\-]*)"


def _path(key: str) -> str:
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", key):
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"


#: Strings, brackets, commas and bare values of a document.
TOKEN = r'"(?:[^"\\]|\\.)*+"|[\[\]{},]|[^\s"\[\]{},:]++'


def _number_at_any_depth(text: Column, key: str) -> Column:
    """The number at a top-level key, found by counting brackets from token to token."""
    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("number"))

    def step(state: Column, token: Column) -> Column:
        first, top = F.substring(token, 1, 1), state["depth"] == 1
        ours = top & (state["key"] == F.lit(f'"{key}"')) & first.rlike("[-0-9]")
        return F.struct(
            (state["depth"] + F.when(first.isin("{", "["), 1).when(first.isin("}", "]"), -1).otherwise(0)).alias("depth"),
            F.when(top & (first == ","), None).when(top & state["key"].isNull() & (first == '"'), token).otherwise(state["key"]).alias("key"),
            F.coalesce(state["number"], F.when(ours, token)).alias("number"),
        )

    return F.aggregate(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), start, step, lambda s: s["number"])


def json_scalar(parsed: Column, text: Column, key: str) -> Column:
    """The value at top-level ``key`` as text (see the module notes).

    ``parsed`` is :func:`parse_properties` of ``text``. Numbers are copied
    from the raw text, so ``150.00`` stays ``150.00`` rather than being
    re-rendered from a binary value. Documents that nest deeper than
    ``NESTING`` levels are walked token by token. Only when the document
    repeats the key is the parsed value rendered.
    """
    path = _path(key)
    value = F.try_variant_get(parsed, path, "variant")
    kind = F.schema_of_variant(value)

    def checked(number: Column) -> Column:
        return F.when(number.try_cast("double") == F.try_variant_get(parsed, path, "double"), number)

    return (
        F.when(kind == F.lit("STRING"), F.try_variant_get(parsed, path, "string"))
        .when(kind == F.lit("BOOLEAN"), F.try_variant_get(parsed, path, "string"))
        .when(
            kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
            F.coalesce(
                checked(F.regexp_extract(text, _top_level_number(key), 1)), checked(_number_at_any_depth(text, key)),
                F.try_variant_get(parsed, path, "string"),
            ),
        )
    )


def json_object_or_null(parsed: Column) -> Column:
    """True when the parsed document is a JSON object."""
    return F.schema_of_variant(parsed).startswith("OBJECT")
