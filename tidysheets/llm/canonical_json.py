"""Canonicalize JSON so that equal values serialize to identical bytes, entirely in the JVM.

Spark sorts keys, strips whitespace and preserves decimals of up to 38 digits exactly. It parses any other number as
a double, so `1e2` would differ from `100`. Such numbers are therefore expanded to plain decimals before parsing.
"""

import json
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIGITS = 38

# A JSON token is a string, a number or a run of other characters. Number groups: sign, integer, fraction, exponent.
TOKEN_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[-0-9][-+.0-9eE]*+|[^"0-9-]++'
NUMBER_PATTERN = r"^(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)$"


def parse_json_strict(text: Column) -> Column:
    """Parse JSON, returning null if it is invalid or has trailing content, which Spark's parser would ignore.

    The text is validated as the first element of a two-element array. The second element is a sentinel: the text's
    own hash, which the text cannot contain.
    """
    sentinel = F.sha2(text, 256)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return F.when(
        F.try_variant_get(wrapped, "$[1]", "string") == sentinel, F.try_parse_json(text)
    )


def with_exact_numbers(parsed: Column, text: Column) -> Column:
    """Return the value `parsed` from `text` with all numbers as exact decimals, or null if any exceeds 38 digits."""

    def normalize_token(token: Column) -> Column:
        return F.when(token.rlike("^[-0-9]"), _to_plain_decimal(token)).otherwise(token)

    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), normalize_token
    )
    may_contain_doubles = parsed.isNotNull() & text.rlike(
        f"[0-9][eE]|[0-9.]{{{MAX_DIGITS + 1}}}"
    )
    return F.when(
        may_contain_doubles,
        F.try_parse_json(F.array_join(tokens, "", null_replacement="?")),
    ).otherwise(parsed)


def canonical_text(value) -> str:
    """Serialize a Python value to the JSON that Spark would produce after `with_exact_numbers`."""
    if isinstance(value, dict):
        sorted_items = sorted(value.items(), key=lambda kv: kv[0].encode("utf-16-be"))
        return f"{{{','.join(f'{canonical_text(key)}:{canonical_text(item)}' for key, item in sorted_items)}}}"
    if isinstance(value, list | tuple):
        return f"[{','.join(map(canonical_text, value))}]"
    if isinstance(value, float):
        return f"{Decimal(repr(value + 0.0)).normalize():f}"
    return json.dumps(value, ensure_ascii=False)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _to_plain_decimal(token: Column) -> Column:
    """Format a number without an exponent or redundant zeros. Return null if it needs more than `MAX_DIGITS`."""
    sign, integer_part, fraction_part, exponent = (
        F.regexp_extract(token, NUMBER_PATTERN, group) for group in range(1, 5)
    )
    unpadded_digits = F.ltrim(F.concat(integer_part, fraction_part), F.lit("0"))
    exponent_value = (
        F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    )
    number_parts = F.struct(
        sign.alias("sign"),
        F.rtrim(unpadded_digits, F.lit("0")).alias("digits"),
        (exponent_value + F.length(unpadded_digits) - F.length(fraction_part)).alias(
            "point"
        ),
    )

    def format_decimal(parts: Column) -> Column:
        digits = parts["digits"]
        point_pos = parts["point"]
        num_digits = F.length(digits)
        point_pos_int = point_pos.cast("int")
        unsigned = (
            F.when(
                point_pos <= 0,
                F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos_int), digits),
            )
            .when(
                point_pos >= num_digits,
                F.concat(digits, F.repeat(F.lit("0"), point_pos_int - num_digits)),
            )
            .otherwise(
                F.concat(
                    F.left(digits, point_pos_int),
                    F.lit("."),
                    F.right(digits, num_digits - point_pos_int),
                )
            )
        )
        fits_precision = (
            F.greatest(point_pos, num_digits, num_digits - point_pos) <= MAX_DIGITS
        )
        return F.when(num_digits == 0, "0").when(
            fits_precision, F.concat(parts["sign"], unsigned)
        )

    return once(number_parts, format_decimal)
