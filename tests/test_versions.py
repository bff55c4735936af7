import pytest

from tests.conftest import configured
from waveframe.sources import versions
from waveframe.sources.scratch import create_scratch_folder, scratch_scope
from waveframe.sources.versions import Store, Table
from waveframe.threads import run_in_parallel

SEEN_TABLE = Table("seen", "key int", ["key"])
VALUES_TABLE = Table("values", "key int, value string", ["key"], claims=SEEN_TABLE)
PAGES_TABLE = Table("pages", "record_id bigint, page bigint", along="page")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def commit_values(store, values, full=False):
    """Commit each key with one row per letter of its value."""
    with store.commit("test", full) as txn:
        write(txn, values)


def write(txn, values):
    txn.write(
        SEEN_TABLE,
        txn.spark.createDataFrame([(key,) for key in values], SEEN_TABLE.schema),
    )
    txn.write(
        VALUES_TABLE,
        txn.spark.createDataFrame(
            [(key, v) for key in values for v in values[key]], VALUES_TABLE.schema
        ),
    )


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def test_unwritten_table_is_empty(store):
    assert (
        store.read(VALUES_TABLE).columns == ["key", "value"]
        and store.read(VALUES_TABLE).isEmpty()
    )


def test_commit_upserts_or_deletes_claimed_keys(store):
    commit_values(store, {1: "ab", 2: "c", 3: "d"})
    previous_df = store.read(VALUES_TABLE)
    commit_values(store, {1: "x", 2: "", 4: "y"})
    assert collect_sorted_tuples(store.read(VALUES_TABLE)) == [
        (1, "x"),
        (3, "d"),
        (4, "y"),
    ]
    assert collect_sorted_tuples(previous_df) == [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
    ]


@pytest.mark.parametrize(("broadcast_bytes", "salted"), [(1 << 20, False), (1, True)])
def test_skewed_key_uses_broadcast_or_salted_join(
    spark, store, capsys, broadcast_bytes, salted
):
    samples_table = Table(
        "samples", "key int, place bigint", ["key"], claims=SEEN_TABLE, index="place"
    )
    for row_counts in ({1: 40, 2: 40, 3: 2}, {2: 3, 3: 0}):
        rows = [
            (key, idx) for key, n_rows in row_counts.items() for idx in range(n_rows)
        ]
        with store.commit("test") as txn:
            txn.write(
                SEEN_TABLE,
                spark.createDataFrame(
                    [(key,) for key in row_counts], SEEN_TABLE.schema
                ),
            )
            txn.write(samples_table, spark.createDataFrame(rows, samples_table.schema))
    overrides = {
        "spark.waveframe.broadcast_bytes": broadcast_bytes,
        "spark.waveframe.salt_rows": 4,
    }
    with configured(spark, overrides | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        current_df = store.read(samples_table)
        current_df.explain()
        assert collect_sorted_tuples(current_df) == [
            (key, idx) for key, n_rows in ((1, 40), (2, 3)) for idx in range(n_rows)
        ]
    (join_line,) = (
        line for line in capsys.readouterr().out.splitlines() if "LeftOuter" in line
    )
    assert ("_salt" if salted else "BroadcastHashJoin") in join_line


def test_full_commit_supersedes_and_retires_earlier_versions(store):
    commit_values(store, {1: "a"})
    first_version = store.last_commit().version
    commit_values(store, {2: "b"}, full=True)
    assert collect_sorted_tuples(store.read(VALUES_TABLE)) == [(2, "b")]
    assert store.retired() == [
        f"{store.uri}/{name}/version={first_version}" for name in ("seen", "values")
    ]


@pytest.mark.parametrize("restarted", [False, True])
def test_failed_commit_leaves_table_unchanged(spark, store, restarted):
    commit_values(store, {1: "a"})
    with pytest.raises(ZeroDivisionError), store.commit("test", full=True) as txn:
        write(txn, {1: "x"})
        raise ZeroDivisionError
    assert (
        collect_sorted_tuples(store.read(VALUES_TABLE)) == [(1, "a")]
        and len(store.retired()) == 2
    )
    commit_values(Store(spark, store.uri) if restarted else store, {2: "b"})
    assert collect_sorted_tuples(store.read(VALUES_TABLE)) == [(1, "a"), (2, "b")]


def test_concurrent_write_conflict_rejects_later_commit(store):
    with pytest.raises(RuntimeError, match="Another writer"), store.commit(
        "slow"
    ) as txn:
        write(txn, {1: "s"})
        commit_values(store, {1: "f"})
    assert collect_sorted_tuples(store.read(VALUES_TABLE)) == [(1, "f")]


def count_scanned_rows(df):
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_scans_only_required_versions(spark, store):
    for key in range(6):
        commit_values(store, {key: "a"})
    commit_values(store, {5: "b"})
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = store.snapshot().read(
            VALUES_TABLE, among=spark.createDataFrame([(2,), (5,)], "key int")
        )
        assert (
            collect_sorted_tuples(result_df) == [(2, "a"), (5, "b")]
            and count_scanned_rows(result_df) == 3
        )


@pytest.mark.parametrize(
    ("record_id", "page"), [("id", "{0}"), ("300 * {0} + id", "0")]
)
def test_rows_scanned_by_large_lookup_do_not_grow_with_history(
    spark, store, record_id, page
):
    rows_scanned = []
    for batch_id in range(20):
        columns = (
            f"{record_id.format(batch_id)} AS record_id",
            f"bigint({page.format(batch_id)}) AS page",
        )
        batch_df = spark.range(300).coalesce(1).selectExpr(*columns)
        with store.commit("test") as txn, configured(
            spark, {"spark.sql.adaptive.enabled": "false"}
        ):
            txn.write(PAGES_TABLE, batch_df)
            if batch_id in (4, 19):
                result_df = txn.read(PAGES_TABLE, among=batch_df)
                assert len(result_df.collect()) == 300
                rows_scanned.append(count_scanned_rows(result_df))
    assert rows_scanned == [300, 300]


@pytest.mark.parametrize("filter_keys", [1, 100])
def test_lookup_results_do_not_depend_on_filter_key_threshold(
    spark, store, monkeypatch, filter_keys
):
    monkeypatch.setattr(versions, "_FILTER_KEYS", filter_keys)
    df = spark.range(-150, 150).selectExpr("pmod(id, 5) AS record_id", "id AS page")
    with store.commit("test") as txn:
        txn.write(PAGES_TABLE, df)
    for predicate, columns in (
        ("record_id < 2", ["record_id"]),
        ("page % 64 IN (-1, 0)", df.columns),
    ):
        result_df = store.snapshot().read(
            PAGES_TABLE, among=df.filter(predicate).select(columns)
        )
        assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
            df.filter(predicate)
        )


def test_compaction_preserves_data_and_rejects_incomplete_table_list(store):
    commit_values(store, {1: "a", 2: "b"})
    commit_values(store, {1: "x"})
    with pytest.raises(ValueError, match="would hide seen"):
        store.compact([VALUES_TABLE])
    store.compact([VALUES_TABLE, SEEN_TABLE])
    assert len(store.snapshot().numbers) == 1 and collect_sorted_tuples(
        store.read(VALUES_TABLE)
    ) == [(1, "x"), (2, "b")]


def test_compaction_keeps_open_readers_valid_and_deletes_only_current_run_versions(
    spark, tmp_path
):
    previous_store, store, expected = (
        Store(spark, tmp_path / "out"),
        Store(spark, tmp_path / "out"),
        {1: "a", 2: "b"},
    )
    commit_values(previous_store, expected)
    previous_run_partition = f"version={previous_store.last_commit().version}"
    for values in [{3: "c"}, {1: ""}, {2: "fg"}, {}]:
        commit_values(store, values)
        pre_compaction_df = store.read(VALUES_TABLE)
        store.compact([VALUES_TABLE, SEEN_TABLE])
        expected |= values
        expected_rows = sorted(
            (key, letter) for key, value in expected.items() for letter in value
        )
        assert (
            collect_sorted_tuples(store.read(VALUES_TABLE))
            == expected_rows
            == collect_sorted_tuples(pre_compaction_df)
        )
    assert [path.name for path in (tmp_path / "out.replaced/values").iterdir()] == [
        previous_run_partition
    ]
    assert len(list((tmp_path / "out/values").iterdir())) == 3


def test_keeps_single_commit_marker_regardless_of_history_length(store, tmp_path):
    for batch_id in range(85):
        with store.commit(f"batch-{batch_id}"):
            pass
    assert (
        len(list(tmp_path.glob("_commits/[!.]*"))) == 1
        and store.last_commit().label == "batch-84"
    )


def test_legacy_layout_raises_instead_of_reading_as_empty(store, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits/00000000-0123abcd.change.batch-0").touch()
    with pytest.raises(ValueError, match="earlier release"):
        store.read(VALUES_TABLE)


def test_pinned_settings_cannot_change(store):
    store.pin(size=1)
    store.pin(size=1)
    with pytest.raises(ValueError, match="size=1, not size=2"):
        store.pin(size=2)


@pytest.fixture
def checkpoint_dir(spark, tmp_path):
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with configured(spark, allow_core_settings), configured(
        spark, {"spark.checkpoint.dir": tmp_path}
    ):
        yield tmp_path


def test_scratch_folders_are_created_in_session_checkpoint_dir(spark, checkpoint_dir):
    assert create_scratch_folder(spark, "test").startswith(
        f"file:{checkpoint_dir}/waveframe-test-"
    )


def test_scratch_scope_deletes_only_folders_created_in_scope(spark, checkpoint_dir):
    create_scratch_folder(spark, "before")
    with scratch_scope():
        create_scratch_folder(spark, "inside")
        run_in_parallel(lambda: create_scratch_folder(spark, "thread"))
    create_scratch_folder(spark, "after")
    assert sorted(path.name.split("-")[1] for path in checkpoint_dir.iterdir()) == [
        "after",
        "before",
    ]
