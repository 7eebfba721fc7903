"""IP address rules as native Column expressions.

The strict rules accept a dotted IPv4 address (four decimal parts 0-255 of ASCII digits, no sign,
space or leading zero) and a full IPv6 address (exactly eight ``:``-joined groups of one to four
ASCII hex digits, no ``::`` shortening). The lenient IPv6 rule reproduces a validator that parsed
each group with a base-16 integer conversion, which also admits signs, ``0x`` prefixes, digit
underscores and padding white space. Every rule is anchored with ``\\A`` and ``\\z`` because ``$``
would accept a trailing line break. A null address is never valid and never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal part 0-255 without a leading zero.
IPV4_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"\A{IPV4_OCTET}(\.{IPV4_OCTET}){{3}}\z"

# A strict IPv6 group: one to four ASCII hex digits.
IPV6_GROUP = r"[0-9A-Fa-f]{1,4}"
IPV6_PATTERN = rf"\A{IPV6_GROUP}(:{IPV6_GROUP}){{7}}\z"

# A lenient IPv6 group, in full: optional white space, optional '+', optional '0x'/'0X' with an
# optional '_', a hex digit, more hex digits each optionally after one '_', optional white space;
# or white space, '-', one or more '0', optional white space. Groups are also at most 4 characters.
IPV6_LENIENT_GROUP = r"\A(\s*\+?(0[xX]_?)?[0-9A-Fa-f](_?[0-9A-Fa-f])*\s*|\s+-0+\s*)\z"


def _present(col: Column) -> Column:
    return F.coalesce(col, F.lit(False))


def is_ipv4(col: Column) -> Column:
    """True for a strict dotted IPv4 address; false for anything else, null included."""
    return _present(col.rlike(IPV4_PATTERN))


def is_ipv6(col: Column, lenient: bool = False) -> Column:
    """True for a full eight-group IPv6 address; false for anything else, null included."""
    if not lenient:
        return _present(col.rlike(IPV6_PATTERN))
    groups = F.split(col, ":", -1)
    return _present(
        (F.size(groups) == 8)
        & F.forall(groups, lambda g: (F.length(g) <= 4) & g.rlike(IPV6_LENIENT_GROUP))
    )


def ip_label(col: Column, lenient: bool = False) -> Column:
    """'valid' when either family accepts the address, else 'invalid'."""
    return F.when(is_ipv4(col) | is_ipv6(col, lenient), F.lit("valid")).otherwise(F.lit("invalid"))


def ip_family(col: Column) -> Column:
    """'ipv4', 'ipv6' or 'invalid' by the strict rules."""
    return (F.when(is_ipv4(col), F.lit("ipv4"))
            .when(is_ipv6(col), F.lit("ipv6"))
            .otherwise(F.lit("invalid")))


def label_ip(df: DataFrame, col: str, out_col: str, lenient: bool = False) -> DataFrame:
    """``df`` with ``out_col`` = 'valid' or 'invalid' for the address in ``col``."""
    return df.withColumn(out_col, ip_label(F.col(col), lenient))
