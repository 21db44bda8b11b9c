"""Recovery of quarantined messages that contain a valid reading in a malformed payload."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import strict_json
from skyledger.functions.columns import evaluate_once
from skyledger.jobs.ingest import add_ingest_metadata
from skyledger.operators.decoding import decode_messages, is_ok
from skyledger.schemas import READING, TOPIC_ROUTE
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Table

log = logging.getLogger(__name__)


def reprocess_quarantine(quarantine: PartitionedTable, raw: Table) -> DataFrame:
    """Move messages that are valid after ``repair_payloads`` from quarantine to the raw table.

    Returns every reprocessed message with its ``old_verdict`` and its ``verdict`` after repair.
    Messages that remain quarantined keep their original payload and verdict. Delivery is
    at-least-once: a message is removed only after its row is written, so a failure between the two
    steps can create a duplicate but cannot lose data.
    """
    quarantine.recover()
    quarantined = (
        quarantine.read().distinct().withColumnRenamed("verdict", "old_verdict")
    )
    reprocessed = decode_messages(
        repair_payloads(quarantined.withColumn("original", F.col("payload")))
    )
    reprocessed = materialize(reprocessed.drop("payload"))
    if partitions := quarantine.partitions_of(reprocessed.where(is_ok())):
        raw.append(add_ingest_metadata(reprocessed.where(is_ok()), TOPIC_ROUTE))
        still_invalid = reprocessed.where(
            ~is_ok() & quarantine.partition_name().isin(partitions)
        ).drop("verdict")
        column_mapping = {"original": "payload", "old_verdict": "verdict"}
        quarantine.replace(partitions, still_invalid.withColumnsRenamed(column_mapping))
    log.info("recovered messages published on the days %s", partitions)
    return reprocessed.drop("original")


def repair_payloads(messages: DataFrame) -> DataFrame:
    """Fix four kinds of formatting error in each ``payload``. Missing values are never imputed.

    Invalid UTF-8 is decoded as Latin-1. One level of wrapping is removed: a JSON string, a
    single-element array, or an object whose only key is ``reading``. Keys are lowercased, keeping
    the last of any duplicates. A whole-number ``weather_code`` such as 3.0 becomes an integer.
    """
    strict_json.allow_duplicate_keys(messages.sparkSession)
    utf8_text = F.try_validate_utf8(F.col("payload").cast("string"))
    df = messages.withColumn(
        "_text", F.coalesce(utf8_text, F.decode("payload", "ISO-8859-1"))
    )
    for repair in (_unwrap_payload, _normalise_keys):
        text, parsed = F.col("_text"), F.col("_parsed")
        repaired = F.when(
            strict_json.is_single_value(text, parsed), repair(text, parsed)
        )
        df = df.withColumn(
            "_parsed", evaluate_once(strict_json.parse_with_sentinel(text))
        )
        df = df.withColumn("_text", evaluate_once(F.coalesce(repaired, text)))
    return df.withColumn("payload", F.col("_text").cast("binary")).drop(
        "_text", "_parsed"
    )


def _unwrap_payload(text: Column, parsed: Column) -> Column:
    """Return a wrapped payload's inner JSON text as written, or null if it is not wrapped."""
    value = F.try_variant_get(parsed, "$[0]", "variant")
    has_only_reading = F.array_distinct(F.json_object_keys(text)) == F.lit(["reading"])
    inner_text = F.regexp_extract(text, r"(?s):(.*)\}", 1)
    has_duplicate_key = F.size(F.json_object_keys(text)) > 1
    return (
        F.when(
            F.json_array_length(text) == 1, F.regexp_extract(text, r"(?s)\[(.*)\]", 1)
        )
        .when(
            has_only_reading & has_duplicate_key,
            F.to_json(strict_json.get_field(parsed, "reading")),
        )
        .when(has_only_reading, inner_text)
        .otherwise(strict_json.as_text(value))
    )


def _normalise_keys(text: Column, parsed: Column) -> Column:
    """Rebuild a JSON object with only the ``READING`` keys, lowercased; null for non-objects."""
    fields = F.try_variant_get(parsed, "$[0]", "map<string, variant>")

    def serialize_field(key: Column) -> Column:
        value, name = fields[key], F.lower(key)
        number = strict_json.as_number(value)
        decimal_value = value.try_cast("decimal(38, 27)")
        is_integer_code = (
            (name == "weather_code") & number.isNotNull() & (decimal_value % 1 == 0)
        )
        json_value = (
            F.when(is_integer_code, decimal_value.cast("long").cast("string"))
            .when(
                F.abs(number) == float("inf"),
                F.when(number > 0, "1e999").otherwise("-1e999"),
            )
            .otherwise(F.to_json(value))
        )
        return F.concat(F.lit('"'), name, F.lit('":'), json_value)

    reading_keys = F.filter(
        F.json_object_keys(text), lambda key: F.lower(key).isin(READING.names)
    )
    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(reading_keys, serialize_field), ","),
        F.lit("}"),
    )
