"""Text-to-number rules against a plain Python statement of the same rules, on generated text."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from growthlens.functions.json import json_scalar, parse_properties
from growthlens.functions.numbers import parse_amount_text, safe_double

AMOUNT = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

texts = st.lists(
    st.one_of(
        st.text(alphabet="0123456789.-+eE ,R", max_size=8),
        st.from_regex(r"\s?-?[0-9]{1,5}(\.[0-9]{0,3})?\s?", fullmatch=True),
        st.sampled_from(["n/a", "", " 12,50", "R 150", "1,250.00", "12d", "1e3", ".5", "5.", "--1"]),
    ),
    min_size=1,
    max_size=40,
)


def expected(text: str, pattern: re.Pattern) -> float | None:
    trimmed = text.strip(" ")
    return float(trimmed) if pattern.fullmatch(trimmed) else None


@settings(max_examples=15, deadline=None)
@given(texts)
def test_amount_and_number_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_amount_text(F.col("v")).alias("a"), safe_double(F.col("v")).alias("n")).collect()
    for v, row in zip(values, got):
        assert row["a"] == expected(v, AMOUNT), v
        assert row["n"] == expected(v, NUMBER), v


@pytest.mark.parametrize("depth", [1, 5, 7, 30])
def test_numbers_stay_as_written_beside_nested_values(spark, depth):
    deep = '{"x": [' * depth + '"a ] } \\" b", 1.0' + "]}" * depth
    text = f'{{"first": {deep}, "amount": 150.00, "last": {deep}, "big": 1.10e2, "flag": true}}'
    df = spark.createDataFrame([(text,)], "t string").withColumn("v", parse_properties(F.col("t")))
    keys = ("amount", "big", "flag", "first")
    assert list(df.select(*[json_scalar(F.col("v"), F.col("t"), k).alias(k) for k in keys]).first()) == ["150.00", "1.10e2", "true", None]
