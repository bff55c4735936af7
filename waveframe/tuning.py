"""Tuning parameters that size units of work. They bound task memory; only approximate results can depend on them.

Each can be set on the session as ``spark.waveframe.<field>``, for example ``spark.waveframe.block_samples``.
"""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

CONF_PREFIX = "spark.waveframe."
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class TuningConfig:
    # Seconds of a series packed into one chunk.
    bucket_seconds: float = 32.0
    # Time buckets with more rows than this are treated as skewed and split by a distributed sort.
    crowded_bucket_rows: int = 1 << 16
    # Samples per wavelet filter block; also the maximum beat length stored in a single row.
    block_samples: int = 1 << 16
    # Sample positions per page, the join key between beats and their samples.
    page_samples: int = 1 << 13
    # Rows per window partition for row numbering and ordered scans over long records.
    window_rows: int = 1 << 16
    # Annotations or beats of one record that share a salt value in a salted join.
    salt_rows: int = 1 << 10
    # File lines or frames rendered per task; also the maximum grid points computed from one row.
    part_rows: int = 1 << 20
    # Bytes of a large file copied per task; a multiple of the file system's block size.
    copy_bytes: int = 1 << 25
    # Maximum number of beat shapes that a task holds in memory.
    local_shapes: int = 1 << 16
    # Beat shapes per cell of the similarity search.
    cell_shapes: int = 1 << 8
    # Tables with a measured size up to this threshold are broadcast to avoid shuffling the samples.
    broadcast_bytes: int = 1 << 26
    # Text files up to this size are read whole; larger ones are split across tasks.
    whole_file_bytes: int = 1 << 24
    # Number of commits a streaming job accumulates before compacting its tables.
    piled_commits: int = 32
    # Salt values per record in a stream-static join whose static table is too large to broadcast.
    stream_salts: int = 16

    def __post_init__(self) -> None:
        for field in fields(self):
            if getattr(self, field.name) <= 0:
                raise ValueError(f"{CONF_PREFIX}{field.name} must be positive")


def get_tuning_config(df: DataFrame) -> TuningConfig:
    """Read the tuning configuration from the Spark session of ``df``."""
    conf = df.sparkSession.conf
    return TuningConfig(
        **{
            f.name: f.type(conf.get(CONF_PREFIX + f.name, str(f.default)))
            for f in fields(TuningConfig)
        }
    )


def get_fan_out_task_count(df: DataFrame) -> int:
    """Return the task count for an expensive stage with a small input, which AQE would give too few partitions."""
    spark = df.sparkSession
    return max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY, "1")),
    )
