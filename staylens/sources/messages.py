"""Decoding of hotel and weather message payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.messages import decode_object
from staylens.schemas import (
    HOTEL_FIELDS,
    WEATHER_MESSAGE_COLUMNS,
    WEATHER_NUMBER_FIELDS,
    WEATHER_TEXT_FIELDS,
)

# A hotel id must be exactly a base-10 integer: optional minus, digits only.
INTEGER_ID_PATTERN = r"^-?[0-9]+\z"


def decode_hotel_messages(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message with the eight hotel members as text.

    Members match case-sensitively; strings are unescaped and otherwise
    unchanged; numbers keep their literal text; anything that is not a valid
    UTF-8 JSON object gives eight NULLs. ``keep`` names topic columns to carry
    in front (such as partition and offset).
    """
    return decode_object(topic, "value", HOTEL_FIELDS, keep=keep)


def integer_id(c: Column | str) -> Column:
    """A text id as BIGINT when it is exactly a base-10 integer, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(INTEGER_ID_PATTERN), c.try_cast("long"))


def hotels_by_id(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded hotel messages whose Id is an integer, with ``hotel_id`` as BIGINT.

    The id test and the projection happen in one step (a zero- or one-row
    ``inline``): a separate filter would be pushed below the decoding and
    parse every payload a second time.
    """
    decoded = decode_hotel_messages(topic, keep)
    cols = [F.col(c) for c in decoded.columns if c != "hotel_id"]
    row = F.struct(integer_id("hotel_id").alias("hotel_id"), *cols)
    return decoded.select(F.inline(F.filter(F.array(row), lambda r: r.getField("hotel_id").isNotNull())))


def decode_weather_messages(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per weather message with typed fields.

    Text members give their text; numeric members take JSON numbers only (a
    number sent as a JSON string, a missing member or null gives NULL while the
    other members stay). A payload that is not a valid JSON object gives NULLs.
    """
    decoded = decode_object(topic, "value", WEATHER_TEXT_FIELDS, WEATHER_NUMBER_FIELDS, keep=keep)
    return decoded.select(*keep, *WEATHER_MESSAGE_COLUMNS)
