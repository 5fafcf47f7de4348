"""Queue messages: decoding bodies into readings, quarantining rejects, encoding readings.

A body is accepted when, after dropping one leading byte order mark, it is one JSON object
with only white space around it.  Each of the ten reading fields takes its value only when
its JSON type fits: a string for text fields, a number for vitals (bare ``NaN`` accepted and
kept).  A missing field, JSON null or a value of another type (a quoted number, ``"abc"``,
``true``, an object) gives NULL and the row stays; unknown fields are ignored.

Decoding runs in the JVM: ``from_json`` with the declared schema reads the values, and
``try_parse_json`` (a strict parser into a Variant) checks that the body is a JSON object and
gives each field's JSON type.  ``NaN`` and ``Infinity`` are not JSON, so they are replaced by
``null`` in the copy given to the strict parser only.  Neither parser looks past the end of
the first value, so the body must also begin with ``{`` and end with ``}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.schema import READING_FIELDS, READING_SCHEMA, VITALS

BOM = "﻿"
_NON_FINITE = r"([:\[,]\s*)[-+]?(NaN|Infinity)"
_NUMERIC_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*|VOID)$"


def strip_bom(text: Column) -> Column:
    """``text`` without one leading byte order mark."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def _variant_type(variant: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))


def decode_columns(body: Column) -> tuple[Column, list[Column]]:
    """(accepted flag, the ten typed reading fields) of a message body column."""
    text = strip_bom(body)
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    has_non_finite = text.contains("NaN") | text.contains("Infinity")
    strict_text = F.when(has_non_finite, F.regexp_replace(text, _NON_FINITE, "$1null")).otherwise(text)
    # Within a list that ends in a 7, a body of exactly one value leaves the 7 second and last.
    listed = F.try_parse_json(F.concat(F.lit("["), strict_text, F.lit(",7]")))
    alone = F.schema_of_variant(F.try_variant_get(listed, "$[1]", "variant")).isin("BIGINT") & F.try_variant_get(listed, "$[2]", "variant").isNull()
    variant = F.try_parse_json(strict_text)
    accepted = (
        trimmed.startswith("{")
        & trimmed.endswith("}")
        & variant.isNotNull()
        & alone
        & F.schema_of_variant(variant).startswith("OBJECT")
    )
    accepted = F.coalesce(accepted, F.lit(False))
    parsed = F.from_json(text, READING_SCHEMA)
    fields = []
    for name in READING_FIELDS:
        kind = _variant_type(variant, name)
        if name in VITALS:
            fits = kind.isNull() | kind.rlike(_NUMERIC_TYPE)
        else:
            fits = kind == "STRING"
        fields.append(F.when(accepted & fits, parsed[name]).alias(name))
    return accepted, fields


def allow_repeated_keys(messages: DataFrame) -> None:
    """An object that repeats a key is still one object; the last value counts."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_messages(messages: DataFrame, body_col: str = "body", keep=("message_id", "received_at")) -> DataFrame:
    """Typed readings of the accepted message bodies, with ``keep`` columns copied."""
    allow_repeated_keys(messages)
    accepted, fields = decode_columns(F.col(body_col))
    return messages.select(*keep, accepted.alias("_accepted"), *fields).where("_accepted").drop("_accepted")


def quarantine_bad_messages(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """The messages whose bodies cannot be decoded, with ``message_id, received_at, body``."""
    allow_repeated_keys(messages)
    accepted, _ = decode_columns(F.col(body_col))
    return messages.where(~accepted).select("message_id", "received_at", body_col)


def judged_messages(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """Each message with the reading its body holds and whether it was ``_accepted``.

    Store or persist this before taking both parts from it, so that bodies are parsed once.
    """
    allow_repeated_keys(messages)
    accepted, fields = decode_columns(F.col(body_col))
    return messages.select("message_id", "received_at", body_col, accepted.alias("_accepted"), *fields)


def parted(judged: DataFrame, body_col: str = "body") -> tuple[DataFrame, DataFrame]:
    """(decoded readings, rejected messages) of judged messages."""
    decoded = judged.where("_accepted").drop("_accepted", body_col)
    return decoded, judged.where(~F.col("_accepted")).select("message_id", "received_at", body_col)


def split_messages(messages: DataFrame, body_col: str = "body") -> tuple[DataFrame, DataFrame]:
    """(decoded readings, rejected messages); each parses the bodies for itself."""
    return parted(judged_messages(messages, body_col), body_col)


def encode_messages(readings: DataFrame) -> DataFrame:
    """One JSON line per reading with all ten fields in message order, nulls written out.

    ``to_json`` quotes non-finite doubles (``"NaN"``); for the five vitals they are written as
    the bare tokens ``NaN`` / ``Infinity``, which the decoder reads back as numbers.  The
    pattern is anchored on an unescaped key, so text inside string values is never touched.
    """
    record = F.struct(*[F.col(name) for name in READING_FIELDS])
    text = F.to_json(record, {"ignoreNullFields": "false"})
    vitals = "|".join(VITALS)
    bare = F.regexp_replace(text, f'([{{,]"(?:{vitals})":)"(NaN|-?Infinity)"', "$1$2")
    return readings.select(bare.alias("value"))


def landed_line(body: Column) -> Column:
    """A body as one raw-zone line: each carriage return and line feed becomes a space."""
    return F.translate(body, "\r\n", "  ")


def decode_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Readings of raw-zone lines: one row per line, all fields NULL for a rejected line."""
    _, fields = decode_columns(F.col(line_col))
    return lines.select(*fields)


def _decode_sql(source: str, body: str, keep: str) -> str:
    text = f"(CASE WHEN starts_with({body}, chr(65279)) THEN substr({body}, 2) ELSE {body} END)"
    fields = []
    for name in READING_FIELDS:
        if name in VITALS:
            fields.append(
                f"CASE WHEN json_type(t) = 'OBJECT' AND json_type(t, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract(t, '$.{name}') AS DOUBLE) END AS {name}"
            )
        else:
            fields.append(
                f"CASE WHEN json_type(t) = 'OBJECT' AND json_type(t, '$.{name}') = 'VARCHAR' "
                f"THEN json_extract_string(t, '$.{name}') END AS {name}"
            )
    accepted = "coalesce(json_type(t) = 'OBJECT', false)"
    return f"""
SELECT {keep}{', ' if keep else ''}{', '.join(fields)}, {accepted} AS accepted
FROM (SELECT *, CASE WHEN json_valid({text}) THEN {text} END AS t FROM {source}) m
"""


# DuckDB statements of message decoding over ``vital_messages`` (test oracles).
DECODED_MESSAGES_SQL = _decode_sql("vital_messages", "body", "message_id, received_at, body")
DECODE_MESSAGES_SQL = f"SELECT * EXCLUDE (accepted, body) FROM ({DECODED_MESSAGES_SQL}) d WHERE accepted"
QUARANTINE_BAD_MESSAGES_SQL = f"SELECT message_id, received_at, body FROM ({DECODED_MESSAGES_SQL}) d WHERE NOT accepted"
READ_LANDED_READINGS_SQL = f"""
SELECT {', '.join(f'CASE WHEN accepted THEN {n} END AS {n}' for n in READING_FIELDS)}
FROM ({_decode_sql("(SELECT translate(body, chr(13) || chr(10), '  ') AS line FROM vital_messages)", "line", "")}) d
"""
