"""Plain-text exports in the layout of the legacy warehouse tables.

Lines hold the fields joined by byte 0x01 with ``\\N`` for null, no quoting,
one ``\\n`` per line, uncompressed UTF-8 — what a Hive text table with the
default row format stores. Demographics go one folder per day
(``stat_date=yyyyMMdd``); new labels replace their whole folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idcensus.schemas import DEMOGRAPHICS, NEW_LABELS
from idcensus.sources.sinks import partition_path, read_hive_text, write_hive_text


def export_demographics_text(demographics: DataFrame, root: str, stat_date: str) -> str:
    """Replace the day's folder under ``root`` with text lines; returns the folder."""
    folder = partition_path(root, stat_date)
    write_hive_text(demographics, folder, DEMOGRAPHICS.fieldNames())
    return folder


def export_new_labels_text(labels: DataFrame, folder: str) -> str:
    """Replace ``folder`` with the new labels as text lines; returns the folder."""
    write_hive_text(labels, folder, NEW_LABELS.fieldNames())
    return folder


def read_demographics_text(spark: SparkSession, root: str) -> DataFrame:
    """Read day folders of text demographics back with the declared schema.

    ``stat_date`` comes from the folder name and stays text.
    """
    lines = spark.read.schema("value string, stat_date string").option("lineSep", "\n").text(root)
    typed = read_hive_text(spark, lines, DEMOGRAPHICS)
    return typed.select(*DEMOGRAPHICS.fieldNames(), "stat_date")
