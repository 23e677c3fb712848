"""String normalization, parsing and formatting for names, IDs, labels and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?\d+\z"
_DECIMAL = r"^[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text for matching names across feeds."""
    return F.lower(F.trim(text))


def normalize_text_or_null(text: Column) -> Column:
    """Apply :func:`normalize_text`, returning null for blank text."""
    return F.when(F.trim(text) != "", normalize_text(text))


def is_integer(text: Column) -> Column:
    """Return whether ``text`` consists of an optional sign followed by digits."""
    return text.rlike(_INTEGER)


def parse_decimal(text: Column) -> Column:
    """Parse a double or return null. Unlike a cast, rejects ``NaN``, ``1d`` and padded text."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def plain_decimal(number: Column) -> Column:
    """Format a double in its shortest non-scientific form, with at least one decimal place."""
    text = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    digits = F.regexp_replace(text, r"^-|\.|0*E.*", "")
    point_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    padded = F.concat(digits, F.repeat(F.lit("0"), point_pos + 1 - F.length(digits)))
    return (
        F.when(~text.contains("E"), text)
        .when(
            point_pos <= 0,
            F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits),
        )
        .otherwise(
            F.concat(
                sign,
                F.left(padded, point_pos),
                F.lit("."),
                F.substr(padded, point_pos + 1),
            )
        )
    )


def format_with_unit(value: Column, unit: str) -> Column:
    """Format a value as ``<value> <unit>``, returning null for null input."""
    return F.concat(value.cast("string"), F.lit(f" {unit}"))


def normalize_id(raw_id: Column, prefix: str) -> Column:
    """Trim and normalize an ID to ``prefix`` plus digits, accepting any prefix case or none."""
    digits = F.regexp_extract(F.trim(raw_id), rf"^(?i:\Q{prefix}\E)?(\d+)\z", 1)
    return F.concat(F.lit(prefix), F.nullif(digits, F.lit("")))
