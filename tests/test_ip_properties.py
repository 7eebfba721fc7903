"""The strict address rules agree with Python's ipaddress module on random address-like text."""

import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterflow.functions.ip import is_ipv4, is_ipv6

PART = st.one_of(st.integers(0, 300).map(str), st.integers(0, 0xFFFFF).map(lambda n: format(n, "x")),
                 st.text(alphabet="0123456789abcdefABCDEF+-_x :.\n\t%", max_size=5))


@st.composite
def addresses(draw):
    sep = draw(st.sampled_from([".", ":"]))
    parts = draw(st.lists(PART, min_size=1, max_size=9))
    text = sep.join(parts)
    if draw(st.booleans()):
        text = draw(st.sampled_from(["", " ", "\n", "0"])) + text + draw(st.sampled_from(["", " ", "\n", ":"]))
    return text


def _v4(s):
    try:
        ipaddress.IPv4Address(s)
        return True
    except ValueError:
        return False


def _v6_full(s):
    if s.count(":") != 7 or "::" in s or "." in s or "%" in s:
        return False
    try:
        ipaddress.IPv6Address(s)
        return True
    except ValueError:
        return False


@settings(max_examples=6, deadline=None)
@given(st.lists(addresses(), min_size=1, max_size=200))
def test_strict_rules_match_ipaddress(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ip string")
    got = [(r.a, r.b) for r in df.select(is_ipv4(F.col("ip")).alias("a"), is_ipv6(F.col("ip")).alias("b")).collect()]
    assert got == [(_v4(v), _v6_full(v)) for v in values]
