import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.brute_force import Dataset
from tests.made_up import write_edge_case_records
from waveframe.session import session_builder
from waveframe.tuning import CONF_PREFIX

# Size limits low enough that a few thousand samples cross every type of boundary and exercise every overflow path.
SMALL_SIZE_SETTINGS = {
    "bucket_seconds": 2.0,
    "crowded_bucket_rows": 1100,
    "block_samples": 1024,
    "page_samples": 256,
    "window_rows": 8,
    "salt_rows": 4,
    "part_rows": 9000,
    "copy_bytes": 100_000,
    "local_shapes": 16,
    "cell_shapes": 4,
    "broadcast_bytes": 500,
    "whole_file_bytes": 4000,
}

# Also split groups across Arrow batches and disable auto-broadcast joins, so small inputs get large-scale query plans.
LARGE_RUN_SIMULATION_CONF = {
    **{CONF_PREFIX + name: value for name, value in SMALL_SIZE_SETTINGS.items()},
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def configured(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_units(spark):
    with configured(spark, LARGE_RUN_SIMULATION_CONF):
        yield


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small handcrafted dataset covering known edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_records(data_dir)
    return Dataset(data_dir)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def ward(data_root):
    """The sf0.01 dataset: a few dozen realistic records."""
    return Dataset(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hospital(data_root):
    """The sf0.1 dataset: a few hundred realistic records, enough for model training."""
    return Dataset(data_root / "sf0.1")
