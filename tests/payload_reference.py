"""A plain-Python statement of the payload rules, used as a brute-force reference in tests."""

from __future__ import annotations

import json

FIELDS = ["id", "name", "title", "free", "new", "pantheon", "pros", "type", "role", "card",
          "pantheon_EN", "god_name_EN", "role_EN"]
STRINGS = FIELDS[1:]


def _one_value(text: str):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def elements(body):
    """The body's elements, or None when it is neither one JSON array nor non-empty JSON Lines."""
    if body is None:
        return None
    ok, value = _one_value(body)
    if ok and isinstance(value, list):
        return value
    lines = [line for line in body.split("\n") if line.strip() != ""]
    if not lines:
        return None
    values = []
    for line in lines:
        ok, value = _one_value(line)
        if not ok:
            return None
        values.append(value)
    return values


def is_record(e) -> bool:
    return isinstance(e, dict) and any(f in e for f in FIELDS)


def is_good(e) -> bool:
    if not is_record(e):
        return False
    i = e.get("id")
    if i is not None and not (isinstance(i, int) and not isinstance(i, bool) and -2**63 <= i < 2**63):
        return False
    return all(e.get(f) is None or isinstance(e.get(f), str) for f in STRINGS)


def record(e) -> tuple:
    vals = [e.get("id")]
    for f in STRINGS:
        v = e.get(f)
        if f in ("free", "new") and f not in e:
            v = ""
        vals.append(v)
    return tuple(vals)


def usable_status(status) -> bool:
    return status is not None and 200 <= status <= 299


def reason(status, body):
    if not usable_status(status):
        return "status"
    if body is None or body.strip() == "":
        return "empty"
    els = elements(body)
    if els is None:
        return "malformed"
    if not any(is_record(e) for e in els):
        return "no_records"
    return None
