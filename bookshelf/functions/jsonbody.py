"""Strict JSON decoding of raw request bodies, batched through Arrow.

Spark's JSON readers are lenient (trailing text, single quotes, non-finite numbers),
and a struct or string map cannot tell an absent key from a null or an array from
its text. These helpers parse each body with a standard JSON parser inside the
Spark task and return the few facts the validation rules need; the rules
themselves stay Spark column expressions.

A body is valid when it is standard JSON whose top value is an object, with white
space allowed around it and nothing else after it. A repeated key keeps its last
value.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType,
)

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1

# A string that holds a plain decimal number: optional minus, digits, optional fraction.
PLAIN_DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


@dataclass(frozen=True)
class Number:
    """A JSON number as it was written: its size is judged from the text, never computed."""

    text: str


_TOKEN = re.compile(r'[ \t\n\r]*(?:([{}\[\],:"])|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
                    r'|(true|false|null))')
_LITERALS = {"true": True, "false": False, "null": None}


def _parse_nested(text):
    """Parse JSON of any depth, holding the open arrays and objects in a list."""
    at, open_values, keys = 0, [], []
    expected = "value"  # or "first value", "key", "first key", ":" or "next"
    while True:
        token = _TOKEN.match(text, at)
        if token is None:
            raise ValueError("not standard JSON")
        at, (mark, number, literal) = token.end(), token.groups()
        if expected.endswith("key") and mark == '"':
            key, at = scanstring(text, at, True)
            keys[-1], expected = key, ":"
            continue
        if expected == ":" and mark == ":":
            expected = "value"
            continue
        if expected == "next" and mark == ",":
            expected = "key" if isinstance(open_values[-1], dict) else "value"
            continue
        if expected.endswith("value") and mark in ("{", "["):
            open_values.append({} if mark == "{" else [])
            keys.append(None)
            expected = "first key" if mark == "{" else "first value"
            continue
        if expected.endswith("value") and mark in (None, '"'):
            if mark:
                value, at = scanstring(text, at, True)
            else:
                value = Number(number) if number else _LITERALS[literal]
        elif mark in ("}", "]") and expected in ("next", "first key" if mark == "}" else "first value") \
                and isinstance(open_values[-1], dict) == (mark == "}"):
            value = open_values.pop()
            keys.pop()
        else:
            raise ValueError("not standard JSON")
        if not open_values:
            if text[at:].strip(" \t\n\r"):
                raise ValueError("text after the value")
            return value
        if isinstance(open_values[-1], dict):
            open_values[-1][keys[-1]] = value
        else:
            open_values[-1].append(value)
        expected = "next"


def parse_standard(text):
    """Parse standard JSON; returns (ok, value). NaN and Infinity literals are rejected."""
    if text is None:
        return False, None
    try:
        try:
            return True, json.loads(text, parse_constant=_reject_constant, parse_float=Number, parse_int=Number)
        except RecursionError:  # deeper than the standard parser goes
            return True, _parse_nested(text)
    except ValueError:
        return False, None


def kind_of(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string"
    if isinstance(value, Number):
        return "number"
    if isinstance(value, list):
        return "array"
    return "object"


def json_text(value) -> str:
    """Compact JSON text of a decoded value; numbers stay as they were written."""
    out, left = [], [value]
    while left:
        item = left.pop()
        if isinstance(item, tuple):  # punctuation and keys, ready to write
            out.append(item[0])
        elif isinstance(item, Number):
            out.append(item.text)
        elif isinstance(item, (dict, list)):
            brackets = "{}" if isinstance(item, dict) else "[]"
            parts = []
            for entry in item:
                if parts:
                    parts.append((",",))
                if isinstance(item, dict):
                    parts += [(json.dumps(entry, ensure_ascii=False) + ":",), item[entry]]
                else:
                    parts.append(entry)
            left += [(brackets[1],), *reversed(parts), (brackets[0],)]
        else:
            out.append(json.dumps(item, ensure_ascii=False))
    return "".join(out)


def safe_text(text):
    """Spark strings are UTF-8; a lone surrogate escape becomes U+FFFD."""
    if text is None:
        return None
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def as_text(value):
    """The decoded string of a string value, the JSON text of anything else but null."""
    if value is None:
        return None
    if isinstance(value, str):
        return safe_text(value)
    return safe_text(json_text(value))


def _number(value):
    """Text of a JSON number or a plain-decimal string; None otherwise."""
    if isinstance(value, Number):
        return value.text
    return value if isinstance(value, str) and PLAIN_DECIMAL.fullmatch(value) else None


def as_long(value):
    """A whole number within the 64-bit range, from a number or a plain-decimal string."""
    text = _number(value)
    if text is None:
        return None
    mantissa, _, exponent = text.lower().partition("e")
    whole, _, fraction = mantissa.lstrip("-").partition(".")
    digits = (whole + fraction).lstrip("0")
    if not digits:
        return 0
    # More digits than this put the number out of range or below 1, whatever its mantissa.
    size = exponent.lstrip("+-").lstrip("0")
    if len(size) > 15:
        return None
    shift = int(size or "0") * (-1 if exponent.startswith("-") else 1) - len(fraction)
    shift += len(digits) - len(digits.rstrip("0"))
    digits = digits.rstrip("0")
    if shift < 0 or len(digits) + shift > 19:
        return None
    number = int(digits) * 10 ** shift * (-1 if text.startswith("-") else 1)
    return number if INT64_MIN <= number <= INT64_MAX else None


def as_double(value):
    """A finite number, from a JSON number or a plain-decimal string."""
    text = _number(value)
    if text is None:
        return None
    result = float(text)
    return result if math.isfinite(result) else None


def _field_type(fields, numbers):
    entries = [StructField("valid", BooleanType()), StructField("keys", ArrayType(StringType()))]
    for name in fields:
        entries += [
            StructField(f"{name}_kind", StringType()),
            StructField(f"{name}_text", StringType()),
        ]
        if name in numbers:
            entries += [StructField(f"{name}_long", LongType()), StructField(f"{name}_double", DoubleType())]
    return StructType(entries)


def decode_fields(row_text, fields, numbers=()):
    """Facts about one body: validity, its keys in order, and each named field."""
    ok, value = parse_standard(row_text)
    out = {"valid": ok and isinstance(value, dict), "keys": None}
    for name in fields:
        out[f"{name}_kind"] = out[f"{name}_text"] = None
        if name in numbers:
            out[f"{name}_long"] = out[f"{name}_double"] = None
    if not out["valid"]:
        return out
    out["keys"] = [safe_text(k) for k in value.keys()]
    for name in fields:
        if name in value:
            item = value[name]
            out[f"{name}_kind"] = kind_of(item)
            out[f"{name}_text"] = as_text(item)
            if name in numbers:
                out[f"{name}_long"] = as_long(item)
                out[f"{name}_double"] = as_double(item)
    return out


def object_fields(body: Column, fields, numbers=()) -> Column:
    """Decode ``body`` and return a struct of facts for the named top-level fields.

    For each field ``f``: ``f_kind`` (null when the key is absent, else one of
    string, null, number, boolean, array, object), ``f_text`` (the decoded string,
    or the JSON text of a non-string value) and, for the fields in ``numbers``,
    ``f_long`` and ``f_double`` (the value read as a whole 64-bit number or a finite
    double, from a JSON number or a plain-decimal string). ``valid`` is true for a standard JSON object and
    ``keys`` lists its keys in document order.
    """
    fields, numbers = tuple(fields), tuple(numbers)
    schema = _field_type(fields, numbers)

    @pandas_udf(schema)
    def decode(bodies: pd.Series) -> pd.DataFrame:
        return to_frame([decode_fields(text, fields, numbers) for text in bodies], schema)

    # A deterministic function would run again for each filter on its result.
    return decode.asNondeterministic()(body)


def to_frame(rows, schema: StructType) -> pd.DataFrame:
    """Rows of dicts as a pandas frame whose columns keep exact 64-bit integers."""
    columns = {}
    for field in schema.fields:
        values = [row[field.name] for row in rows]
        if isinstance(field.dataType, LongType):
            columns[field.name] = pd.array(values, dtype="Int64")
        elif isinstance(field.dataType, BooleanType):
            columns[field.name] = pd.array(values, dtype="boolean")
        elif isinstance(field.dataType, DoubleType):
            columns[field.name] = pd.array(values, dtype="Float64")
        else:
            columns[field.name] = pd.Series(values, dtype="object")
    return pd.DataFrame(columns)
