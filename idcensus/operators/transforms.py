"""Row-level operators of the demographics job: dedup, decode, filters, joins.

Every operator is a declarative ``DataFrame`` transform, so Catalyst can push
filters into the scan, prune columns and fuse the decode into one
whole-stage-codegen span. Nothing here collects rows or runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from idcensus.functions.identity import (
    MIN_FIRST_ID_LENGTH,
    age_in_year,
    birth_year,
    birthday,
    decode_sex,
    encode_sex,
    gender_from_parity,
)
from idcensus.functions.text import clean_text, parse_integer

IDENTITY_KEYS = ("first_id_number", "second_id_number")

DECODED_COLUMNS = ("imei", "uid", "first_id_number", "second_id_number",
                   "birthday", "age", "gender")


def survivor_key(*columns: str) -> Column:
    """Sort key that orders rows by the given columns ascending, nulls last."""
    parts: list[Column] = []
    for name in columns:
        parts.append(F.col(name).isNull().alias(f"{name}_missing"))
        parts.append(F.col(name).alias(name))
    return F.struct(*parts)


def dedup_identities(df: DataFrame, group_by: Sequence[str] = (),
                     order_by: Sequence[str] = ("user_id", "imei"),
                     count_as: str | None = None) -> DataFrame:
    """One row per exact raw ``(first_id_number, second_id_number)``.

    The survivor is the row with the lowest ``order_by`` values, nulls last,
    so reruns choose the same row. Keys compare as stored: ``2`` and ``02``
    differ, and a null second part is a pair of its own.

    This is a ``groupBy`` with a ``min`` (over a struct of the order columns,
    or over the one order column when it is numeric) rather than a window:
    the partial aggregate runs before the shuffle, so a hot identity shared by
    a third of all rows is reduced to one row per map task and never lands
    whole in a single reducer. ``group_by`` adds keys (such as ``stat_date``)
    so every day deduplicates in the same shuffle; ``count_as`` keeps the
    number of raw rows per pair for funnel counts.
    """
    order_by = [c for c in order_by if c in df.columns]
    keys = [*group_by, *IDENTITY_KEYS]
    single_numeric = (len(order_by) == 1
                      and isinstance(df.schema[order_by[0]].dataType, NumericType))
    if single_numeric:
        # min() skips nulls and is null only when every value is: the lowest
        # value, nulls last, in a fixed-width buffer that hash-aggregates.
        aggs = [F.min(order_by[0]).alias(order_by[0])]
        survivor_cols = [F.col(order_by[0])]
    else:
        aggs = [F.min(survivor_key(*order_by)).alias("_survivor")]
        survivor_cols = [F.col(f"_survivor.{c}").alias(c) for c in order_by]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    passthrough = [c for c in df.columns if c in keys]
    return out.select(*survivor_cols, *passthrough, *extra)


def decode_identities(df: DataFrame, year: Column | int,
                      uid_col: str = "user_id", keep: dict[str, str] | None = None) -> DataFrame:
    """Decode raw records into demographics columns plus ``reject_reason``.

    Input columns: ``imei``, ``uid_col``, ``first_id_number``,
    ``second_id_number``. The output has the seven demographics columns and
    ``reject_reason``, the first reason the record cannot be decoded; when it
    is set, the seven columns are null. Decoding never raises, so a malformed
    record can be counted or set aside instead of failing the whole job.
    ``keep`` maps output names to input columns carried through unchanged,
    such as the raw values a quarantine needs.

    The parse runs in stages (clean, then cut, then judge): each stage's
    columns are referenced several times by the next, so the optimizer keeps
    the stages apart and every trim, pattern match and cast runs once per row.
    """
    carried = [F.col(src).alias(name) for name, src in (keep or {}).items()]
    names = [name for name in (keep or {})]
    year_col = year if isinstance(year, Column) else F.lit(int(year))
    cleaned = df.select(
        *carried,
        F.col("imei").isNull().alias("_no_imei"),
        F.col(uid_col).cast("bigint").alias("_uid"),
        clean_text("imei").alias("_imei"),
        clean_text("first_id_number").alias("_first"),
        parse_integer(clean_text("second_id_number"), "int").alias("_second"),
        year_col.cast("int").alias("_year"),
    )
    cut = cleaned.select(
        *names, "_no_imei", "_uid", "_imei", "_first", "_second", "_year",
        F.coalesce(F.length("_first"), F.lit(0)).alias("_first_len"),
        birthday("_first").alias("_born"),
    )
    judged = cut.select(
        *names, "_uid", "_imei", "_first", "_second", "_year", "_born",
        birth_year("_born").alias("_birth_year"),
        F.when(F.col("_no_imei"), F.lit("null_imei"))
        .when(F.col("_uid").isNull(), F.lit("bad_uid"))
        .when(F.col("_second").isNull(), F.lit("bad_second_id"))
        .when(F.col("_first_len") < MIN_FIRST_ID_LENGTH, F.lit("short_id"))
        .when(birth_year("_born").isNull(), F.lit("bad_birth_year"))
        .alias("reject_reason"),
    )
    ok = F.col("reject_reason").isNull()
    decoded = {
        "imei": F.col("_imei"),
        "uid": F.col("_uid"),
        "first_id_number": F.col("_first"),
        "second_id_number": F.col("_second").cast("string"),
        "birthday": F.col("_born"),
        "age": age_in_year("_birth_year", F.col("_year")),
        "gender": gender_from_parity("_second"),
    }
    cols = [F.when(ok, expr).alias(name) for name, expr in decoded.items()]
    return judged.select(*names, *cols, "reject_reason")


def valid_rows(decoded: DataFrame) -> DataFrame:
    """Decoded rows without a reject reason, without the reason column."""
    return decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_rows(decoded: DataFrame) -> DataFrame:
    """Decoded rows that carry a reject reason."""
    return decoded.where(F.col("reject_reason").isNotNull())


def filter_age_band(df: DataFrame, lo: int = 7, hi: int = 76) -> DataFrame:
    """Ages from ``lo`` to ``hi``, both inclusive."""
    return df.where(F.col("age").between(lo, hi))


def filter_gender(df: DataFrame, gender: str) -> DataFrame:
    """Rows of one gender."""
    return df.where(F.col("gender") == F.lit(gender))


def conform_output(df: DataFrame, schema: StructType) -> DataFrame:
    """Shape rows into a table schema: names, order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def known_devices(known: DataFrame) -> DataFrame:
    """Non-null device keys of the training set, untrimmed and with repeats."""
    return known.select("imei").where(F.col("imei").isNotNull())


def join_by_device(rows: DataFrame, per_device: DataFrame, how: str) -> DataFrame:
    """Join rows to an aggregate with one row per ``imei``, whose columns follow.

    Rows without a device match nothing. An aggregate is already partitioned by
    its key, and a plain join would reuse that; Spark can split the partition of
    a hot device only if both sides are shuffled for the join. The null-safe
    condition makes it do so.
    """
    right = per_device.where(F.col("imei").isNotNull()).withColumnRenamed("imei", "_device")
    return rows.join(right, rows["imei"].eqNullSafe(right["_device"]), how).drop("_device")


def flag_new_devices(decoded: DataFrame, known: DataFrame, flag: str = "_new_device") -> DataFrame:
    """Add a boolean column: true when the row's device is not in the training set.

    A left join to the distinct known keys, so the row count is unchanged and
    the flag can be counted in the same aggregate as everything else.
    """
    keys = known_devices(known).distinct().withColumn("_known", F.lit(True))
    flagged = join_by_device(decoded, keys, "left")
    return flagged.withColumn(flag, F.col("_known").isNull()).drop("_known")


def exclude_known_devices(labels: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose ``imei`` is not a device of the training set.

    A left anti equi-join: label values on either side are ignored, a null key
    on the right removes nothing, and duplicates on the left all stay. No
    broadcast is forced, because the training set grows with the data; AQE
    turns it into a broadcast at run time when the key side is small. The keys
    are not made distinct: an aggregated side would keep its partitioning, and
    Spark could not split the partition of a default device id.
    """
    return labels.join(known_devices(known), on="imei", how="left_anti")


def to_new_labels(demographics: DataFrame, known: DataFrame,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Device labels of demographics rows that the training set lacks.

    Gender goes through the training-label code and back, as the label export
    does, so anything but ``male`` ends up ``female``.
    """
    coded = demographics.select(*keep, "imei", encode_sex("gender").alias("code"))
    fresh = exclude_known_devices(coded, known)
    return fresh.select("imei", decode_sex("code").alias("sex"), *keep)


def attach_devices(certs: DataFrame, devices: DataFrame) -> DataFrame:
    """Inner join of accounts to their devices on ``user_id = uid``.

    Every matching device row stays, so one account fans out to its devices.
    """
    joined = certs.join(devices, certs["user_id"] == devices["uid"], "inner")
    return joined.select(devices["imei"], devices["uid"],
                         certs["first_id_number"], certs["second_id_number"])
