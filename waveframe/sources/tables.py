"""Input table schemas and readers. Each table is stored in the data folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_DELIVERY_SCHEMA = (
    "file_id bigint, record_id bigint, delivered_at timestamp_ntz, content string"
)

SCHEMAS = {
    "signals": (
        "record_id bigint, sample_idx bigint, time_s double, voltage_lead1 double, voltage_lead2 double, "
        "received_at timestamp_ntz"
    ),
    "annotations": (
        "record_id bigint, ann_idx bigint, r_idx bigint, rr bigint, beat_duration string, beat_type string, "
        "received_at timestamp_ntz"
    ),
    "signal_files": _DELIVERY_SCHEMA,
    "annotation_files": _DELIVERY_SCHEMA,
    "record_catalog": "record_id bigint, device_model string, sample_rate_hz int, started_at timestamp_ntz",
    "lead_map": "record_id bigint, lead_no int, lead_name string, priority int",
    "probe_points": "probe_id bigint, record_id bigint, lead_no int, time_s double",
    "excerpt_requests": "request_id bigint, record_id bigint, start_s double, stop_s double, steps int",
    "beat_classes": "beat_type string, beat_class string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
