"""Workbook parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from erario.functions.periods import month_from_parts
from erario.schema import MEASURES
from erario.sources import workbooks
from erario.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark
from tests import fixtures as fx

KEYS = {"ESTADO": "state", "ENTIDADE": "entity_id", "ANO": "yr", "MÊS": "mo"}
AMOUNT = re.compile(r"^[+-]?[0-9]+(,[0-9]+)?$")
INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def brute_force(files, headers):
    """Parse every revenue sheet in Python; returns (rows, rejects)."""
    rows, rejects = [], []
    for f in files:
        if f.sheet != "arrecadacao":
            continue
        text = f.content[1:] if f.content.startswith("﻿") else f.content
        lines = [ln for ln in re.split(r"\r?\n", text) if ln != ""]
        header = lines[0].split(";")
        if any(h not in header for h in KEYS):
            rejects.append((f.file_id, 0, lines[0], "missing_header"))
            continue
        pos = {name: header.index(h) for h, name in KEYS.items()}
        pos.update({c: header.index(headers[c]) for c in MEASURES if headers[c] in header})
        for no, line in enumerate(lines[1:], start=1):
            fields = line.split(";")
            if len(fields) != len(header):
                rejects.append((f.file_id, no, line, "field_count"))
                continue
            ints_ok = all(INT.match(fields[pos[k]]) for k in ("entity_id", "yr", "mo"))
            amounts_ok = all(fields[pos[c]] == "" or AMOUNT.match(fields[pos[c]]) for c in MEASURES if c in pos)
            if not (ints_ok and amounts_ok):
                rejects.append((f.file_id, no, line, "bad_value"))
                continue

            def money(c):
                if c not in pos or fields[pos[c]] == "":
                    return None
                return float(Decimal(fields[pos[c]].replace(",", ".")).quantize(Decimal("0.01"), ROUND_HALF_EVEN))

            rows.append((float(f.file_id), float(no), f.snapshot.isoformat(), fields[pos["state"]],
                         float(int(fields[pos["entity_id"]])), float(int(fields[pos["yr"]])),
                         float(int(fields[pos["mo"]])), *[money(c) for c in MEASURES]))
    rejects = [(float(a), float(b), c, d) for a, b, c, d in rejects]
    return rows, rejects


def _check(spark, files_df, lines_df):
    headers = {r.column_name: r.source_header for r in lines_df.collect()}
    rows, rejects = brute_force(files_df.collect(), headers)
    assert_same_rows(rows_of_spark(workbooks.ingest_workbooks(files_df, lines_df)), rows, "rows")
    assert_same_rows(rows_of_spark(workbooks.sheet_rejects(files_df, lines_df)), rejects, "rejects")


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_matches_brute_force(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    _check(spark, read_table(spark, folder, "sheet_files"), read_table(spark, folder, "revenue_lines"))


def test_awkward_files(spark):
    # Made-up exports exercising a byte-order mark, Windows line ends, a missing
    # measure column, 'n/d', a short line, an empty line, a non-integer year and a
    # file without its entity header.
    head = "id_uf;co_periodo;ESTADO;ENTIDADE;ANO;MÊS;1.1 - PRIMÁRIO;IPVA;TOTAL GERAL DA RECEITA TRIBUTÁRIA"
    good = "﻿" + head + "\r\n" + "\r\n".join([
        "1;jan 2020;X;1;2020;1;10,5;;100,25",
        "1;fev 2020;X;1;2020;2;n/d;3;100",
        "1;mar 2020;X;1;2020;3;1",
        "",
        "1;abr 2020;X;1;20x0;4;1;2;3",
        "1;jan 2020;X;1;2020;1;10,5;;100,25",
    ]) + "\r\n"
    no_entity = "id_uf;ESTADO;ANO;MÊS;IPVA\n1;X;2020;1;5\n"
    other_sheet = head + "\n1;jan 2020;X;1;2020;1;1;1;1\n"
    files = spark.createDataFrame(
        [(1, "x/a.csv", "arrecadacao", dt.date(2020, 5, 1), good),
         (2, "x/b.csv", "arrecadacao", dt.date(2020, 6, 1), no_entity),
         (3, "x/c.csv", "notas", dt.date(2020, 6, 1), other_sheet)],
        "file_id bigint, file_name string, sheet string, snapshot date, content string",
    )
    lines = fx.lines(spark)
    _check(spark, files, lines)
    got = {r.line_no: r.reason for r in workbooks.sheet_rejects(files, lines).filter("file_id = 1").collect()}
    assert got == {2: "bad_value", 3: "field_count", 4: "bad_value"}
    assert workbooks.sheet_rejects(files, lines).filter("file_id = 2").collect()[0].reason == "missing_header"
    rows = workbooks.ingest_workbooks(files, lines).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 5]
    assert rows[0].sec_primary == Decimal("10.50") and rows[0].ipva is None and rows[0].icms is None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sheet_diff_against_current_table(spark, data_dir, tables):
    # The diff reads the sheet's current rows without counting versions; it must
    # equal the diff built on the full current table, and its gaps must be exact.
    from erario import jobs
    from erario.plans import panel
    from erario.plans.workbook_diff import workbook_sheet_diff
    from pyspark.sql import functions as F

    folder = f"{data_dir}/{tables}"
    got = jobs.workbook_sheet_diff(spark, folder)
    parsed = jobs.ingest_workbooks(spark, folder)
    current = panel.current_versions(read_table(spark, folder, "revenue_sheet"), read_table(spark, folder, "tax_entities"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(workbook_sheet_diff(parsed, current)), "sheet diff")
    wrong = got.filter(~(F.col("icms_diff").eqNullSafe(F.col("file_icms") - F.col("sheet_icms")))
                       | ~(F.col("total_diff").eqNullSafe(F.col("file_total") - F.col("sheet_total"))))
    assert wrong.count() == 0 and got.count() > 0


def test_bad_files_and_values_are_set_aside(spark):
    """Empty files, a blank first line, amounts no column can hold and impossible years (all made up)."""
    head = "ESTADO;ENTIDADE;ANO;MÊS;IPVA"
    contents = [None, "", "\ufeff", f"\n{head}\nX;1;2019;1;5", f"{head}\r\n\r\nX;1;2019;1;{'9' * 30}\r\nX;1;999999999;1;5,5\r\n"]
    files = spark.createDataFrame(
        [(i, "f", "arrecadacao", dt.date(2020, 1, 1), c) for i, c in enumerate(contents)],
        "file_id bigint, file_name string, sheet string, snapshot date, content string",
    )
    rows = workbooks.ingest_workbooks(files, fx.lines(spark)).collect()
    assert [(r.file_id, r.line_no, r.yr, r.ipva) for r in rows] == [(4, 2, 999999999, Decimal("5.50"))]
    rejects = workbooks.sheet_rejects(files, fx.lines(spark)).collect()
    assert sorted((r.file_id, r.line_no, r.reason) for r in rejects) == [
        *[(i, 0, "missing_header") for i in range(4)], (4, 1, "bad_value"),
    ]
    assert spark.createDataFrame([(999999999, 1)], "yr int, mo int").select(month_from_parts("yr", "mo")).first()[0] is None
