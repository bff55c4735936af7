"""Tests for the isolated sessions that the library creates alongside the caller's session."""

import os

import pyarrow as pa

from waveframe.session import create_isolated_session


def get_worker_daemons(session):
    def emit_daemon_pid(batches):
        for _ in batches:
            yield pa.record_batch({"daemon": [os.getppid()]})

    return {
        row.daemon
        for row in session.range(0, 2, 1, 2)
        .mapInArrow(emit_daemon_pid, "daemon long")
        .collect()
    }


def test_isolated_sessions_share_python_workers_when_caller_uses_artifact_isolation(
    spark,
):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.artifact.isolation.enabled", "true")
    daemon_pids = set().union(
        *(
            get_worker_daemons(create_isolated_session(caller_session, {}))
            for _ in range(3)
        )
    )
    assert len(daemon_pids) == 1
    assert get_worker_daemons(caller_session) != daemon_pids


def test_isolated_session_snapshots_config_at_creation(spark):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.waveframe.salt_rows", "5")
    session = create_isolated_session(caller_session, {"spark.waveframe.part_rows": 7})
    caller_session.conf.set("spark.waveframe.salt_rows", "6")
    assert [
        session.conf.get(f"spark.waveframe.{name}")
        for name in ("salt_rows", "part_rows")
    ] == ["5", "7"]
    assert caller_session.conf.get("spark.waveframe.part_rows", None) is None
