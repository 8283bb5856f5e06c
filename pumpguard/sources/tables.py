"""Typed readers for the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("sample_file", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("work_hours", T.DoubleType()),
    T.StructField("engine_rpm", T.DoubleType()),
    T.StructField("pump_rpm", T.DoubleType()),
    T.StructField("pump_pressure", T.DoubleType()),
    T.StructField("oil_temp", T.DoubleType()),
    T.StructField("flow_gear", T.DoubleType()),
    T.StructField("dist_pressure", T.DoubleType()),
    T.StructField("disp_current", T.DoubleType()),
    T.StructField("low_switch", T.IntegerType()),
    T.StructField("high_switch", T.IntegerType()),
    T.StructField("forward_pump", T.IntegerType()),
    T.StructField("reverse_pump", T.IntegerType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LABELS_SCHEMA = T.StructType([
    T.StructField("sample_file", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("sample_file", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("run", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("prob", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
])

INPUTS_SCHEMA = T.StructType([
    T.StructField("sample_file", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("run", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("features_as_of", T.TimestampType()),
])

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("sample_file", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "pump_readings": READINGS_SCHEMA,
    "failure_labels": LABELS_SCHEMA,
    "run_scores": SCORES_SCHEMA,
    "run_inputs": INPUTS_SCHEMA,
    "prior_submission": SUBMISSION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table under its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pump_readings")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "failure_labels")


def run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores")


def run_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature version behind each sample of each write of ``run_scores``."""
    return read_table(spark, data_dir, "run_inputs")


def prior_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_submission")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a headed CSV file or folder: under a declared schema, or with inferred types."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
