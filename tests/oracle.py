"""Brute-force, row-at-a-time versions of the payload rules, used as test oracles."""

import json
import math
import re

PLAIN_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
DIGITS = re.compile(r"[0-9]+")


def _reject_constant(name):
    raise ValueError(name)


def load_object(text):
    """The payload as a dict (last repeat wins), or None when it is not one JSON object."""
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str) and PLAIN_DECIMAL.fullmatch(v):
        f = float(v)
    else:
        return None
    return f if math.isfinite(f) else None


def integer(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and DIGITS.fullmatch(v):
        return int(v)
    return None


def string(v):
    return v if isinstance(v, str) else None


def transaction_reason(value):
    if value is None:
        return "null_value"
    o = load_object(value)
    if o is None:
        return "malformed_json"
    if o.get("amount") is None:
        return "missing_amount"
    if number(o["amount"]) is None:
        return "bad_amount"
    return None


def account_reason(value):
    if value is None:
        return None
    o = load_object(value)
    if o is None:
        return "malformed_json"
    if o.get("riskScore") is None:
        return "missing_risk"
    if number(o["riskScore"]) is None:
        return "bad_risk"
    return None
