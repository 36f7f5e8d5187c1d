"""Property checks against plain-Python definitions."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendwise.functions.features import parse_number
from lendwise.functions.losses import clipped_log_loss

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity")


def python_parse(text):
    if text is None:
        return None
    stripped = text.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(stripped):
        return None
    return float(stripped)


texts = st.lists(
    st.text(alphabet="0123456789+-.eE ,N/Aa\t", min_size=0, max_size=8)
    | st.sampled_from(["NaN", "Infinity", "-Infinity", " 12 ", ".5", "5.", "1e2", "1,000"]),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_parse_number_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r["v"] for r in df.select(parse_number("x").alias("v")).collect()]
    for text, value in zip(values, got):
        want = python_parse(text)
        if want is None:
            assert value is None, text
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, text


def test_clipped_loss_is_finite_at_certainty(spark):
    rows = [(0.0, 1.0), (1.0, 0.0), (0.0, 0.0), (1.0, 1.0), (None, 1.0), (0.5, None)]
    df = spark.createDataFrame(rows, "p double, label double")
    got = [r["l"] for r in df.select(clipped_log_loss("p", "label").alias("l")).collect()]
    assert got[0] == pytest.approx(-math.log(1e-15))
    assert got[1] == pytest.approx(-math.log(1e-15), rel=1e-3)
    assert got[2] == pytest.approx(0.0, abs=1e-12) and got[3] == pytest.approx(0.0, abs=1e-12)
    assert got[4] is None and got[5] is None
    mean = df.filter(F.col("p").isNotNull() & F.col("label").isNotNull()).agg(F.avg(clipped_log_loss("p", "label"))).first()[0]
    assert math.isfinite(mean)
