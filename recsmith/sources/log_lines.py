"""Parsing of raw log-file lines.

Each physical line of a daily log file is the five log fields joined by
U+0001, with no quoting: a double quote is an ordinary character.  A line
may start with a byte-order mark and end with a carriage return; both are
removed once.  Exactly five fields make a valid row (an empty field is
null, nothing is trimmed); any other line goes to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.sources.schemas import FIELD_SEP, LOG_COLUMNS


def _stripped(line):
    no_bom = F.regexp_replace(line, "\\A\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (array), ``n_fields`` and ``reason`` (null when valid)."""
    body = _stripped(F.col("line"))
    fields = F.split(body, FIELD_SEP, -1)
    reason = (
        F.when(body == F.lit(""), F.lit("empty_line"))
        .when(F.size(fields) < 5, F.lit("too_few_fields"))
        .when(F.size(fields) > 5, F.lit("too_many_fields"))
    )
    return (
        lines.withColumn("fields", fields)
        .withColumn("n_fields", F.size("fields").cast("int"))
        .withColumn("reason", reason)
    )


def valid_rows(parsed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """The valid lines as log rows (empty fields become null)."""
    cols = [
        F.nullif(F.get(F.col("fields"), i), F.lit("")).alias(name)
        for i, name in enumerate(LOG_COLUMNS)
    ]
    return parsed.where(F.col("reason").isNull()).select(*keep, *cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: lines as stored, with their field count and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "n_fields", "reason"
    )


def scan_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid log rows, quarantined lines)`` from raw lines."""
    parsed = parse_lines(lines)
    return valid_rows(parsed), rejected_lines(parsed)


def arrival_day(file_name):
    """The arrival day ``YYYY-MM-DD`` from a ``.../dt=YYYY-MM-DD/...`` path."""
    return F.regexp_extract(file_name, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
