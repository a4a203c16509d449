"""Writers: one-day overwrites, whole-table overwrites and the text layout."""

from __future__ import annotations

import glob
import os

from helpers import frame_rows, multiset
from idcensus.plans import exports
from idcensus.schemas import DEMOGRAPHICS, NEW_LABELS
from idcensus.session import work_path

# Made-up demographics rows.
ROW_A = ("da", 1, "99000119900315", "1", "19900315", 27, "male")
ROW_B = ("db", 2, "99000219881102", "2", "19881102", 29, "female")


def _demo(spark, rows):
    return spark.createDataFrame(rows, DEMOGRAPHICS)


def _text_bytes(folder: str) -> bytes:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return b"".join(open(p, "rb").read() for p in parts)


def test_text_layout_bytes(spark):
    folder = f"{work_path(spark, 'test-text')}/new_labels"
    rows = spark.createDataFrame([('a"b', "male"), ("", None)], NEW_LABELS).coalesce(1)
    exports.export_new_labels_text(rows, folder)
    data = _text_bytes(folder.replace("file:", ""))
    assert sorted(data.split(b"\n")) == sorted([b'a"b\x01male', b"\x01\\N", b""])
    assert data.endswith(b"\n")
    assert not glob.glob(os.path.join(folder.replace("file:", ""), "*.gz"))


def test_text_roundtrip_keeps_empty_strings_and_nulls(spark):
    root = f"{work_path(spark, 'test-roundtrip')}/demographics"
    row_empty = ("", 3, "99000319900315", "5", "19900315", 27, "male")
    row_null = (None, None, "99000419900315", "5", "19900315", None, "male")
    exports.export_demographics_text(_demo(spark, [ROW_A, row_empty, row_null]), root, "20171220")
    got = frame_rows(exports.read_demographics_text(spark, root))
    expected = [(*r, "20171220") for r in (ROW_A, row_empty, row_null)]
    assert got == multiset(expected)
