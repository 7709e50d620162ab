"""number() agrees with exact decimal arithmetic on generated text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from spendgauge.functions.numbers import number

DECIMAL_TEXT = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def expected(text):
    if text is None:
        return None
    s = text.strip(" ")
    if not DECIMAL_TEXT.fullmatch(s):
        return None
    value = Decimal(s).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 18 else None


numbers = st.decimals(min_value=Decimal("-1e12"), max_value=Decimal("1e12"), allow_nan=False,
                      allow_infinity=False, places=14)
texts = st.one_of(
    numbers.map(lambda d: f"{d}"),
    numbers.map(lambda d: f"{d:E}"),
    numbers.map(lambda d: f"  {d}  "),
    st.sampled_from(["", " ", "NaN", "Infinity", "-Infinity", "1,5", "abc", "0x10", "-", "1.2.3", "1e", "+.5"]),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_number_matches_exact_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(number("x")).collect()]
    assert got == [expected(v) for v in values]
