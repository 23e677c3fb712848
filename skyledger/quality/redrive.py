"""Repair and redrive messages that were quarantined only for formatting errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from skyledger.functions.documents import (
    is_json_object,
    deduplicate_members,
    decode_utf8,
    extract_member_values,
)
from skyledger.operators.filters import all_not_null
from skyledger.quality.messages import validate_messages, quarantine_messages
from skyledger.schemas import (
    INT,
    LOG_POSITION_SCHEMA,
    TEXT,
    WEATHER_EVENT_SCHEMA,
    WEATHER_RECORD_SCHEMA,
)
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.sources.tables import Table
from skyledger.workspace import materialize

_JSON_NUMBER_PATTERN = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def redrive_messages(quarantine: Table, clean: Table) -> DataFrame:
    """Move repairable messages to ``clean`` and return each quarantined message's outcome.

    Repairs field name casing, quoted numbers and fractional values in integer fields. Other
    messages stay in quarantine unchanged. Idempotent: rerunning does not append duplicates.
    """
    position_cols = LOG_POSITION_SCHEMA.names
    text = decode_utf8(F.col("value"))
    members = F.when(is_json_object(text), extract_member_values(text))
    # Generator expressions (explode) stop Spark from re-parsing the members for each field.
    repaired = (
        quarantine.read()
        .select(
            *position_cols,
            F.col("reason").alias("first_reason"),
            F.explode(F.array(members)),
        )
        .withColumn("members", F.explode(F.array(deduplicate_members(F.col("col")))))
        .select(
            *position_cols,
            "first_reason",
            _repair_payload(F.col("members")).alias("value"),
        )
    )
    remaining_reason = F.when(all_not_null("value"), F.col("reason")).otherwise(
        F.col("first_reason")
    )
    record = F.when(remaining_reason.isNull(), F.struct("document.*", "loaded_time"))
    outcomes = materialize(
        validate_messages(repaired)
        .select(*position_cols, "first_reason", remaining_reason, record)
        .toDF(*position_cols, "reason", "remaining_reason", "record")
        .select(*position_cols, "reason", "remaining_reason", "record.*")
    )
    recovered = outcomes.where(~all_not_null("remaining_reason")).select(
        *position_cols, *WEATHER_RECORD_SCHEMA.names
    )
    already_loaded = (
        clean.read().select(*position_cols).join(recovered, position_cols, "left_semi")
    )
    clean.append(recovered.join(already_loaded, position_cols, "left_anti"))
    quarantine.replace(quarantine.read().join(recovered, position_cols, "left_anti"))
    return outcomes


def message_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, redrive the repairable ones, and return all outcomes."""
    clean = create_scratch_table(spark, "clean_messages")
    quarantine = create_scratch_table(spark, "message_quarantine")
    quarantine_messages(
        read_table(spark, data_dir, "weather_messages"), clean, quarantine
    )
    return redrive_messages(quarantine, clean)


def _repair_payload(members: Column) -> Column:
    pairs = F.concat_ws(
        ",", *(_repair_field(members, field) for field in WEATHER_EVENT_SCHEMA)
    )
    return F.when(members.isNotNull(), F.format_string("{%s}", pairs).cast("binary"))


def _repair_field(members: Column, field: StructField) -> Column:
    """Return an array holding the repaired field as JSON text, empty if no member matches."""
    exact_matches = F.filter(members, lambda member: member["name"] == field.name)
    any_case_matches = F.filter(
        members, lambda member: member["name"].rlike(rf"^(?i){field.name}\z")
    )

    def serialize_member(member: Column) -> Column:
        value = member["value"]
        is_string = member["json_type"] == "string"
        if field.dataType != TEXT:
            is_string &= ~value.rlike(_JSON_NUMBER_PATTERN)
        if field.dataType == INT:
            rounded = F.when(
                value.rlike(_JSON_NUMBER_PATTERN), value.try_cast("decimal(38, 0)")
            )
            value = F.coalesce(rounded.cast("string"), value)
        quoted = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
        return F.concat(
            F.lit(f'"{field.name}":'), F.when(is_string, quoted).otherwise(value)
        )

    return F.transform(
        F.when(F.size(any_case_matches) == 1, any_case_matches).otherwise(
            exact_matches
        ),
        serialize_member,
    )
