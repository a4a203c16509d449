"""Schemas of the job's inputs and outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Certification records: which account certified which identity on which device.
CERT_INFO = _schema(
    ("imei", StringType()),
    ("user_id", LongType()),
    ("first_id_number", StringType()),
    ("second_id_number", StringType()),
    ("stat_date", StringType()),
    ("update_time", TimestampNTZType()),
)

# Certification records in a table partitioned by ``stat_date``.
CERT_RECORD = StructType([f for f in CERT_INFO.fields if f.name != "stat_date"])

# Account-to-device links, one snapshot per day.
DEVICE_UID = _schema(
    ("imei", StringType()),
    ("uid", LongType()),
    ("stat_date", StringType()),
)

# Training-set device labels, read by position.
KNOWN_LABELS = _schema(
    ("imei", StringType()),
    ("sex", IntegerType()),
)

# Decoded demographics; the table adds the ``stat_date`` partition column.
DEMOGRAPHICS = _schema(
    ("imei", StringType()),
    ("uid", LongType()),
    ("first_id_number", StringType()),
    ("second_id_number", StringType()),
    ("birthday", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
)

# Device labels the training set lacks.
NEW_LABELS = _schema(
    ("imei", StringType()),
    ("sex", StringType()),
)

# Malformed records set aside with the first reason they cannot be decoded.
QUARANTINE = _schema(
    ("imei", StringType()),
    ("user_id", LongType()),
    ("first_id_number", StringType()),
    ("second_id_number", StringType()),
    ("reject_reason", StringType()),
)

# Run metrics returned by the daily job.
RUN_METRICS = StructType([
    StructField("stat_date", StringType(), True),
    StructField("age_year", IntegerType(), True),
    StructField("raw_count", LongType(), True),
    StructField("unique_count", LongType(), True),
    StructField("rejected_count", LongType(), True),
    StructField("valid_count", LongType(), True),
    StructField("male_count", LongType(), True),
    StructField("female_count", LongType(), True),
    StructField("gender_ratio", DoubleType(), True),
    StructField("new_label_count", LongType(), True),
])
