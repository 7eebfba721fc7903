from pyspark.sql import functions as F

from rosterflow.functions.ip import ip_family, ip_label, is_ipv4, is_ipv6
from rosterflow.functions.text import fold, rule_length

STRICT_VALID = ["192.168.0.1", "0.0.0.0", "255.255.255.255", "2001:0db8:85a3:0:0:8A2E:0370:7334"]
ALWAYS_INVALID = ["256.1.1.1", "01.2.3.4", "+1.2.3.4", "-1.2.3.4", "1.2.3", "1..3.4", "1.2.3.4.5", " 1.2.3.4",
                  "1.2.3.4\n", "", "::1", "2001:db8::1", "1:2:3:4:5:6:7:", "::ffff:1.2.3.4",
                  "12345:2:3:4:5:6:7:8", "g:2:3:4:5:6:7:8", "-0:2:3:4:5:6:7:8", "1.2.3.4:80",
                  "fe80:0:0:0:0:0:0:1%eth0", "1:2:3:4:5:6:7:8\n"]
LENIENT_ONLY = ["+1:2:3:4:5:6:7:8", "0x1f:2:3:4:5:6:7:8", "1_f:2:3:4:5:6:7:8", " 1:2:3:4:5:6:7:8",
                " -0:2:3:4:5:6:7:8"]


def _labels(spark, values, lenient):
    df = spark.createDataFrame([(v,) for v in values], "ip string")
    return [r.l for r in df.select(ip_label(F.col("ip"), lenient).alias("l")).collect()]


def test_strict_rules(spark):
    values = STRICT_VALID + ALWAYS_INVALID + LENIENT_ONLY + [None]
    got = _labels(spark, values, False)
    want = ["valid"] * len(STRICT_VALID) + ["invalid"] * (len(values) - len(STRICT_VALID))
    assert got == want


def test_lenient_rules(spark):
    values = STRICT_VALID + LENIENT_ONLY + [v for v in ALWAYS_INVALID if v != "1:2:3:4:5:6:7:8\n"] + [None]
    got = _labels(spark, values, True)
    n_valid = len(STRICT_VALID) + len(LENIENT_ONLY)
    assert got == ["valid"] * n_valid + ["invalid"] * (len(values) - n_valid)


def test_families_and_checks(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("1:2:3:4:5:6:7:8",), ("10.01.2.3",), (None,)], "ip string")
    rows = df.select(is_ipv4(F.col("ip")).alias("v4"), is_ipv6(F.col("ip")).alias("v6"),
                     ip_family(F.col("ip")).alias("f")).collect()
    assert [tuple(r) for r in rows] == [(True, False, "ipv4"), (False, True, "ipv6"), (False, False, "invalid"),
                                        (False, False, "invalid")]


def test_text_rules(spark):
    df = spark.createDataFrame([("Y  ",), ("é" * 255,), ("true",), ("  Solvarin\t",), (None,)], "v string")
    rows = df.select(rule_length(F.col("v")).alias("n"), fold(F.col("v")).alias("f")).collect()
    assert [r.n for r in rows] == [1, 255, 4, 11, None]
    assert rows[3].f == "solvarin"


# Made-up response bodies, one per layout the parser has to tell apart.
BODIES = [
    (1, 200, '[{"id": 1, "name": "a"}, {"id": 2, "name": "b"}]', ["good", "good"]),
    (2, 200, '[\n  {\n    "id": 3,\n    "pantheon_EN": "X"\n  }\n]', ["good"]),
    (3, 200, '{"id": 4, "name": "c"}\n\n{"id": 5, "free": "Y"}\n', ["good", "good"]),
    (4, 200, "[]", []),
    (5, 200, '[{"id": "6", "name": "d"}, {"id": 7, "free": true}, {"id": 8, "pros": ["x"]}, 3, "s", {}]',
     ["bad", "bad", "bad", "bad", "bad", "bad"]),
    (6, 200, '[{"id": 9, "name": "e"}] trailing', None),
    (7, 200, '[{"id": 10}]\n[{"id": 11}]', ["bad", "bad"]),
    (8, 200, '[{"id": 12, "name"', None),
    (9, 200, "   ", None),
    (10, 500, '[{"id": 13}]', None),
    (11, 200, '{"code": "error", "message": "no handler"}', ["bad"]),
    (12, 200, '[{"id": 1.5, "name": "f"}, {"name": "\\u00e9t\\u00e9", "extra": 1}]', ["bad", "good"]),
]


def test_folding_maps_each_character_by_itself(spark):
    from rosterflow.functions.text import fold

    df = spark.createDataFrame([(" ΟΔΟΣ ",), ("İX",)], "v string")
    assert [r[0] for r in df.select(fold(F.col("v"))).collect()] == ["οδοσ", "ix"]
