"""Parsing raw workbook exports into typed revenue rows.

Each export is one row of ``sheet_files`` whose ``content`` is the whole
sheet as ``;``-separated text.  Parsing stays inside Spark's built-in
functions: the content is split into lines and exploded, each line is split
into fields, and headers are located per file before the explode so every
data line only indexes into its field array.  Lines that cannot be read go to
a quarantine table with a reason, so every data line of a revenue sheet is
either output or quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.schema import MEASURES, MONEY
from erario.sources.lines import known_lines

REVENUE_SHEET_NAME = "arrecadacao"

# Headers of the identifying columns in the exports, and the names they map to.
KEY_HEADERS = {"ESTADO": "state", "ENTIDADE": "entity_id", "ANO": "yr", "MÊS": "mo"}

# An amount: optional sign, digits, optional ',' and decimals; no grouping.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(,[0-9]+)?\z"


def header_map(lines: DataFrame) -> dict[str, str]:
    """``column_name -> source_header`` for the ten money columns (at most ten rows reach the driver)."""
    rows = known_lines(lines, MEASURES).select("column_name", "source_header").collect()
    return {r.column_name: r.source_header for r in rows}


def _field(fields: Column, index: Column) -> Column:
    return F.when(index > 0, F.element_at(fields, index))


def _all_lines() -> Column:
    """The lines of ``content``, empty ones too, without a leading byte-order mark."""
    return F.split(F.regexp_replace(F.coalesce("content", F.lit("")), "^﻿", ""), "\r?\n")


def split_lines(files: DataFrame, headers: dict[str, str]) -> DataFrame:
    """One row per non-empty data line of each revenue sheet, with header positions.

    Columns: ``file_id, snapshot, header, n_header, line_no, line`` plus
    ``_pos_<name>`` (1-based position of each mapped header, 0 when absent).
    """
    sheets = files.filter(F.col("sheet") == F.lit(REVENUE_SHEET_NAME))
    per_file = sheets.select("file_id", "snapshot", _all_lines().alias("_lines")).select(
        "file_id",
        "snapshot",
        F.get("_lines", F.lit(0)).alias("header"),
        F.filter(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))), lambda x: x != F.lit("")).alias("_data"),
    )
    header_fields = F.split(F.col("header"), ";", -1)
    positions = {f"_pos_{name}": F.array_position(header_fields, F.lit(h)).cast("int") for h, name in KEY_HEADERS.items()}
    positions.update({f"_pos_{c}": F.array_position(header_fields, F.lit(headers[c])).cast("int") for c in MEASURES})
    located = per_file.withColumns({"n_header": F.size(header_fields), **positions})
    return located.select(
        *[c for c in located.columns if c != "_data"],
        F.posexplode("_data").alias("_i", "line"),
    ).withColumn("line_no", (F.col("_i") + 1).cast("int")).drop("_i")


def _has_key_headers() -> Column:
    ok = F.lit(True)
    for name in KEY_HEADERS.values():
        ok = ok & (F.col(f"_pos_{name}") > 0)
    return ok


def _amount(cell: Column) -> Column:
    """The amount in a cell; null for an empty one and for what no money column can hold."""
    return F.when(cell != F.lit(""), F.translate(cell, ",", ".")).try_cast(MONEY)


def _typed(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), ";", -1)
    raw = {name: _field(fields, F.col(f"_pos_{name}")) for name in [*KEY_HEADERS.values(), *MEASURES]}
    amount_ok = F.lit(True)
    for c in MEASURES:
        cell = raw[c]
        amount_ok = amount_ok & F.coalesce((cell == F.lit("")) | (cell.rlike(AMOUNT_PATTERN) & _amount(cell).isNotNull()), F.lit(True))
    ints_ok = (
        raw["entity_id"].try_cast("bigint").isNotNull()
        & raw["yr"].try_cast("int").isNotNull()
        & raw["mo"].try_cast("int").isNotNull()
    )
    reason = (
        F.when(F.size(fields) != F.col("n_header"), F.lit("field_count"))
        .when(~(ints_ok & amount_ok), F.lit("bad_value"))
    )
    amounts = {
        c: _amount(raw[c]) for c in MEASURES
    }
    return lines.select(
        "file_id",
        "line_no",
        "snapshot",
        "line",
        reason.alias("reason"),
        raw["state"].alias("state"),
        raw["entity_id"].try_cast("bigint").alias("entity_id"),
        raw["yr"].try_cast("int").alias("yr"),
        raw["mo"].try_cast("int").alias("mo"),
        *[v.alias(c) for c, v in amounts.items()],
    )


def incomplete_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue sheets whose header lacks a key or one of the ten measures, with what is missing."""
    expected = F.array(*[F.lit(h) for h in [*KEY_HEADERS, *header_map(lines).values()]])
    missing = F.array_except(expected, F.split(F.get(_all_lines(), F.lit(0)), ";", -1))
    sheets = files.filter(F.col("sheet") == F.lit(REVENUE_SHEET_NAME))
    return sheets.select("file_id", "file_name", missing.alias("missing")).filter(F.size("missing") > 0)


def ingest_workbooks(files: DataFrame, lines: DataFrame, complete: bool = False) -> DataFrame:
    """Typed revenue rows, one per readable data line of every revenue sheet.

    With ``complete`` only files whose header names all ten measures count.
    """
    split = split_lines(files, header_map(lines)).filter(_has_key_headers())
    if complete:
        split = split.filter(" and ".join(f"_pos_{c} > 0" for c in MEASURES))
    typed = _typed(split).filter(F.col("reason").isNull())
    return typed.select("file_id", "line_no", "snapshot", "state", "entity_id", "yr", "mo", *MEASURES)


def sheet_rejects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines (and whole files) of revenue sheets that the ingest could not read.

    A file lacking a key header gives a single row with ``line_no`` 0, its
    header line and reason ``missing_header``.
    """
    headers = header_map(lines)
    split = split_lines(files, headers)
    bad_lines = _typed(split.filter(_has_key_headers())).filter(F.col("reason").isNotNull())
    sheets = files.filter(F.col("sheet") == F.lit(REVENUE_SHEET_NAME))
    first = F.get(_all_lines(), F.lit(0))
    header_fields = F.split(first, ";", -1)
    missing = F.lit(False)
    for h in KEY_HEADERS:
        missing = missing | (F.array_position(header_fields, F.lit(h)) == 0)
    bad_files = sheets.filter(missing).select(
        "file_id", F.lit(0).alias("line_no"), first.alias("line"), F.lit("missing_header").alias("reason")
    )
    return bad_lines.select("file_id", "line_no", "line", "reason").unionByName(bad_files)
