"""Speed report jobs: headers, tables, merged records, dedup, audit, rollup and lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import reports as ops
from roadflow.operators import speeds
from roadflow.schemas import SPEED_BY_ROAD
from roadflow.session import job_folder
from roadflow.sources.files import read_csv, write_csv
from roadflow.sources.tables import read_table


def _reports(spark, tables_dir):
    return read_table(spark, tables_dir, "speed_reports")


def report_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.report_headers(_reports(spark, tables_dir))


def report_average_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-speed table rows per report, direction and weekday."""
    return ops.average_rows(ops.table_bodies(_reports(spark, tables_dir)))


def report_summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary table rows per report, direction and weekday."""
    return ops.summary_rows(ops.table_bodies(_reports(spark, tables_dir)))


def speed_measurement_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed measurement records of every report, before deduplication."""
    return ops.parse_reports(_reports(spark, tables_dir))


SPEED_RECORD_COLUMNS = ["source_file", "station_id", "road_name", "direction", "measurement_date",
                        "day_of_week", "avg_speed_kmh", "vehicle_count"]


def speed_record_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedup_speed_records(speed_measurement_merge(spark, tables_dir)).select(*SPEED_RECORD_COLUMNS)


def report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = _reports(spark, tables_dir)
    return ops.report_audit(reports, ops.parse_reports(reports))


def speed_report_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated speed measurements, one per report, direction and weekday."""
    return ops.dedup_speed_records(speed_measurement_merge(spark, tables_dir)).select(*ops.MEASUREMENT_COLUMNS)


def speed_by_road_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speeds.speed_by_road(speed_report_extract(spark, tables_dir))


def speed_road_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street rollup of the speed measurements, written as CSV by road name and read back."""
    path = job_folder(spark, "speed_by_road") + "/csv"
    write_csv(speed_by_road_frame(spark, tables_dir), path, order_by=["road_name", "road_key"])
    return read_csv(spark, path, SPEED_BY_ROAD)


def speed_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured speed per road key for edge costing."""
    return speeds.speed_lookup(speed_by_road_frame(spark, tables_dir))
