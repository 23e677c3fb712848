"""Strict JSON parsing on top of Spark's permissive parser.

``from_json`` ignores trailing text and returns partial results for some truncated objects.
This module only yields values for complete, well-formed objects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.schemas import TEXT, record

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_flaw"
_END_SENTINEL = "_end_of_envelope"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(payload.cast("string"))


def to_json_bytes(value: Column) -> Column:
    """Serialize a struct as a UTF-8 JSON object, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"}).cast("binary")


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON object.

    The text is wrapped in an array, followed by a sentinel. The parser skips the text without
    materializing values, and finds the sentinel as the second element only if the object is
    well-formed, complete and has no trailing content.
    """
    envelope = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = F.from_json(
        envelope, f"array<struct<{_END_SENTINEL}: boolean>>", _STRICT_JSON_OPTIONS
    )
    return F.coalesce(
        text.rlike(r"^\s*\{") & F.get(parsed, 1)[_END_SENTINEL], F.lit(False)
    )


def with_parsed_document(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse ``text`` into a ``document`` column (null if malformed) and add a ``mistyped`` flag.

    A type mismatch nulls only the affected field and sets the flag. Flat objects that parse
    cleanly (nearly all messages) are parsed once; the rest need a second validation pass.
    """
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parsed = df.withColumn("_text", text).withColumn(
        "_parsed",
        F.from_json("_text", record(schema, **{_CORRUPT_RECORD_COLUMN: TEXT}), options),
    )
    is_corrupt = F.col("_parsed")[_CORRUPT_RECORD_COLUMN].isNotNull()
    is_well_formed = (
        ~is_corrupt & _ends_at_first_brace(F.col("_text"))
    ) | is_json_object(F.col("_text"))
    parse_result = F.struct(
        F.when(
            is_well_formed, F.col("_parsed").dropFields(_CORRUPT_RECORD_COLUMN)
        ).alias("document"),
        is_corrupt.alias("mistyped"),
    )
    validated = parsed.select(*df.columns, parse_result.alias("_outcome"))
    # Use a generator so predicate pushdown does not duplicate the parse expression.
    return validated.select(*df.columns, F.inline(F.array("_outcome")))


def extract_member_types(text: Column) -> Column:
    """Return the top-level members of a well-formed JSON object as an array of (name, json_type).

    Parsing values as strings loses their quoting, so every JSON string is first prefixed with
    ``s``. The first character of a value then identifies its type.
    """
    return F.transform(
        F.map_entries(
            F.from_json(_tag_strings(text), "map<string,string>", _STRICT_JSON_OPTIONS)
        ),
        lambda member: F.struct(
            F.substr(member["key"], F.lit(2)).alias("name"),
            _infer_tagged_type(member["value"]).alias("json_type"),
        ),
    )


def is_json_string(text: Column, name: str) -> Column:
    """Return whether a top-level member of a well-formed JSON object is a string."""
    tagged = F.from_json(
        _tag_strings(text), record(**{f"s{name}": TEXT}), _STRICT_JSON_OPTIONS
    )
    return tagged[f"s{name}"].startswith("s")


def extract_member_values(text: Column) -> Column:
    """Extend :func:`extract_member_types` with ``value``: the unquoted string or the JSON text."""
    values = F.map_values(F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS))
    return F.zip_with(
        extract_member_types(text),
        values,
        lambda member, value: member.withField("value", value),
    )


def deduplicate_members(members: Column) -> Column:
    """Deduplicate members by name, keeping the last occurrence as JSON parsers do."""
    names = members["name"]
    deduplicated = F.filter(
        members,
        lambda member, index: ~F.array_contains(
            F.slice(names, index + 2, F.size(names)), member["name"]
        ),
    )
    return F.when(
        F.size(F.array_distinct(names)) < F.size(names), deduplicated
    ).otherwise(members)


def _tag_strings(text: Column) -> Column:
    return F.regexp_replace(text, _JSON_STRING, '"s$1')


def _ends_at_first_brace(text: Column) -> Column:
    """Return whether the first closing brace is the last character of ``text``.

    Slices bytes because indexing by character would require decoding the whole string.
    """
    all_but_last = F.substr(text.cast("binary"), F.lit(1), F.octet_length(text) - 1)
    return text.endswith("}") & ~all_but_last.cast("string").contains("}")


def _infer_tagged_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+\z"), "integer")
        .otherwise("decimal")
    )
