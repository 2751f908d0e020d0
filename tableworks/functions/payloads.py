"""Expressions over raw HTTP response bodies stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableworks.functions.scalars import _col


def starts_with_json(body: Column | str, opener: str) -> Column:
    """True when the body, ignoring leading white space, starts with ``opener``."""
    return F.regexp_replace(_col(body), r"^\s+", "").startswith(opener)


#: What standard JSON doesn't know, Spark's parser must not accept either.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: Column | str, opener: str) -> Column:
    """True when the whole body is one strict JSON value that starts with ``opener``.

    An object may repeat a key.  Spark's parser ignores what follows a value, so
    the body is parsed as the first of two array elements, and the second one,
    the body's checksum, must be there.
    """
    b = _col(body)
    end = F.crc32(b).cast("string")
    parsed = F.array(F.from_json(F.concat(F.lit("["), b, F.lit(', "'), end, F.lit('"]')), "array<string>", STRICT_JSON))
    # A lambda, so that each body is parsed once for both conditions.
    alone = F.exists(parsed, lambda values: (F.size(values) == 2) & (values[1] == end))
    return F.when(starts_with_json(b, opener), F.coalesce(alone, F.lit(False))).otherwise(F.lit(False))


def array_length(body: Column | str) -> Column:
    """Number of elements when the body is a JSON array, else NULL."""
    return F.when(is_json(body, "["), F.json_array_length(_col(body)))


def is_json_array(body: Column | str) -> Column:
    return array_length(body).isNotNull()


def message_equals(body: Column | str, value: str, path: str = "$.message") -> Column:
    """True when the body is a JSON object whose field at ``path`` equals ``value``
    exactly (case-sensitive)."""
    b = _col(body)
    return F.coalesce(is_json(b, "{") & (F.get_json_object(b, path) == F.lit(value)), F.lit(False))


def error_kind(status: Column | str, body: Column | str,
               error_openers: tuple[str, ...] = ('{"message"', '{"error"')) -> Column:
    """``'http'`` for a status outside 200-299, ``'body'`` for a success status
    whose body is an error object, else NULL."""
    s = _col(status)
    body_error = None
    for opener in error_openers:
        hit = starts_with_json(body, opener)
        body_error = hit if body_error is None else (body_error | hit)
    return (F.when(s.isNull() | (s < 200) | (s > 299), F.lit("http"))
            .when(F.coalesce(body_error, F.lit(False)), F.lit("body")))
