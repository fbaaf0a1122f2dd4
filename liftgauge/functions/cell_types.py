"""Infer the narrowest type compatible with every value in a string column.

Each value's compatible types are encoded as a bitmask, and the column's mask is their ``bit_and``.
Tasks and files can therefore be processed independently and their masks merged in any order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from liftgauge.functions.numbers import plain_number

# Bit flag per type, in order of preference. ``string`` accepts any value, so it needs no flag.
TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


def read_as(text: Column, kind: str) -> Column:
    """Parse the text as type ``kind``, returning null if it is incompatible."""
    if kind == "bigint":
        return when(text.rlike(r"\A\s*+[+-]?[0-9]++\s*+\z"), text.try_cast("bigint"))
    if kind == "boolean":
        return when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))
    return plain_number(text) if kind == "double" else text


def compatible_type_mask(text: Column) -> Column:
    """Return the bitmask of compatible types. Null input gives null and does not affect inference."""
    return (
        when(
            read_as(text, "bigint").isNotNull(),
            TYPE_BITS["bigint"] | TYPE_BITS["double"],
        )
        .when(read_as(text, "double").isNotNull(), TYPE_BITS["double"])
        .when(read_as(text, "boolean").isNotNull(), TYPE_BITS["boolean"])
        .when(text.isNotNull(), 0)
    )


def narrowest_type(mask: Column) -> Column:
    """Return the preferred type in the bitmask, or ``string`` if the mask is zero or null."""
    candidates = (
        when(mask.bitwiseAND(bit) != 0, dtype) for dtype, bit in TYPE_BITS.items()
    )
    return coalesce(*candidates, lit("string"))
