"""Spreadsheet workbooks as a distributed read.

Each workbook is one row of a ``binaryFile`` scan; ``mapInPandas`` opens
it with ``zipfile`` and ``xml.etree`` (no spreadsheet library needed) and
emits columns A and B of the active sheet as trimmed text, one row per
sheet row.  Workbooks spread over tasks; one workbook is read by one task.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL = "http://schemas.openxmlformats.org/package/2006/relationships"


def _active_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    view = wb.find("m:bookViews/m:workbookView", _NS)
    active = int(view.get("activeTab", "0")) if view is not None else 0
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    rid = sheets[active].get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{{{_REL}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def read_workbook(data: bytes, columns: tuple[str, ...] = ("A", "B")) -> list[tuple[int, list[str | None]]]:
    """(row number, [cell text per requested column]) of the active sheet."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        for si in sst.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    sheet = ElementTree.fromstring(z.read(_active_sheet_path(z)))
    out = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[str, str] = {}
        for c in row.findall("m:c", _NS):
            col = re.match(r"[A-Z]+", c.get("r", "")).group(0)
            if col not in columns:
                continue
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                text = None if v is None else v.text
                if kind == "s" and text is not None:
                    text = shared[int(text)]
            values[col] = text
        out.append((int(row.get("r", len(out) + 1)), [None if values.get(k) is None else values[k].strip()
                                                      for k in columns]))
    return out


def read_xlsx(spark: SparkSession, glob: str, columns: tuple[str, ...] = ("A", "B"),
              names: tuple[str, ...] = ("label", "quantity")) -> DataFrame:
    """Columns of the active sheet of every workbook matching ``glob``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(glob).select("path", "content")
    schema = "path string, row_no int, " + ", ".join(f"{n} string" for n in names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                for row_no, vals in read_workbook(bytes(content), columns):
                    rows.append((path, row_no, *vals))
            yield pd.DataFrame(rows, columns=["path", "row_no", *names])

    return files.mapInPandas(run, schema)
