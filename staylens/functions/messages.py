"""JSON payload expressions for message-log records.

``from_json`` with text fields returns a JSON number re-printed from a double
(``23.0110`` becomes ``23.011``). Message decoding promises the literal text,
so number literals are taken from the payload itself with a regular
expression anchored on the quoted key. Inside a valid JSON document ``"Key":``
can only occur as a member name, because any quote inside a string value is
escaped. Both steps are built-in expressions evaluated in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# A JSON number token (RFC 8259 grammar).
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; NULL when the bytes are not valid UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.is_valid_utf8(v), v.cast("string"))


def text_schema(fields: list[str]) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields])


def number_literal(text: Column, field: str) -> Column:
    """Literal text of a JSON number member ``field``; NULL when absent or not a number."""
    pattern = '"' + re.escape(field) + r'"\s*:\s*(' + JSON_NUMBER + r")\s*[,}]"
    found = F.regexp_extract(text, pattern, 1)
    return F.when(found != F.lit(""), found)


def is_json_object(text: Column) -> Column:
    """True when the text is one complete, valid JSON object.

    ``from_json`` alone is not enough: with partial results enabled it returns
    the members read before a truncation point.
    """

    def elements(*parts: Column) -> Column:
        return F.size(F.try_variant_get(F.try_parse_json(F.concat(*parts)), "$", "array<variant>"))

    # The parser stops after the first value, so the text is parsed as one of exactly two array elements. Only a text
    # with a bracket of its own can end the array early; it must also be the single element of another.
    whole = elements(F.lit("["), text, F.lit(",0]")) == 2
    alone = F.when(text.contains("]"), elements(F.lit("["), text, F.lit("]")) == 1).otherwise(True)
    return whole & alone & text.rlike(r"^[ \t\n\r]*\{")


# A JSON string, escapes included.
_STRING = r'"(?:[^"\\]|\\.)*+"'


def own_members(text: Column, fields: list[str]) -> Column:
    """An object's text without nested objects and without strings other than the names in ``fields``.

    What is left of a member whose value is a number is its name and that
    number. Texts without nested objects are returned as they are.
    """
    names = "|".join(re.escape(f) for f in fields)
    # An unmatched group is replaced by nothing.
    bare = F.regexp_replace(text, f'("(?:{names})"(?=\\s*:))|{_STRING}', "$1")
    inner = F.regexp_extract(bare, r"(?s)^\s*\{(.*)\}\s*\z", 1)
    depth = F.length(inner) - F.length(F.replace(inner, F.lit("{"), F.lit("")))
    # Each step takes out the innermost objects.
    flat = F.reduce(F.sequence(F.lit(0), depth), inner, lambda t, _: F.regexp_replace(t, r"\{[^{}]*\}", ""))
    return F.when(text.rlike(r"(?s)\{.*\{"), F.concat(F.lit("{"), flat, F.lit("}"))).otherwise(text)


# A member whose value is an unquoted number: a closing quote, a colon, a digit.
_HAS_NUMBER_MEMBER = r'"\s*:\s*-?[0-9]'


def decode_object(
    df: DataFrame,
    value: str,
    text_fields: dict[str, str],
    number_fields: dict[str, str] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode the JSON object payload in column ``value`` into columns.

    ``text_fields`` and ``number_fields`` map member names to output names.
    Text members give a JSON string's text or a scalar's literal text; number
    members give a DOUBLE only for JSON numbers. Anything but a valid UTF-8
    JSON object gives NULL in every decoded column.

    The payload text and its parsed form are each computed once, in their own
    projection: the optimizer keeps a non-trivial expression that later steps
    use several times in its own projection instead of copying it into each
    use, so the JSON is parsed once per message. Literal number text is looked
    up only in payloads that have an unquoted number at all.
    """
    number_fields = number_fields or {}
    schema = StructType(
        [StructField(m, StringType()) for m in text_fields]
        + [StructField(m, DoubleType()) for m in number_fields if m not in text_fields]
    )
    step1 = df.select(*keep, payload_text(value).alias("_text"))
    text = F.col("_text")
    numbers = F.when(text.rlike(_HAS_NUMBER_MEMBER), own_members(text, list(text_fields)))
    step2 = step1.select(
        *keep,
        F.when(is_json_object(text), F.from_json(text, schema)).alias("_parsed"),
        numbers.alias("_numbers"),
    )
    parsed = F.col("_parsed")
    cols = []
    for member, name in text_fields.items():
        literal = number_literal(F.col("_numbers"), member)
        # Of repeated members the parser keeps the last, which may be another one.
        literal = F.when(literal.try_cast("double") == parsed.getField(member).try_cast("double"), literal)
        cols.append(F.when(parsed.isNotNull(), F.coalesce(literal, parsed.getField(member))).alias(name))
    for member, name in number_fields.items():
        # A JSON string member reads as NULL, except the texts NaN and Infinity,
        # which no JSON number can produce; those are NULL too.
        d = parsed.getField(member)
        cols.append(F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d).alias(name))
    return step2.select(*keep, *cols)
