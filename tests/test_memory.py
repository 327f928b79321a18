"""Test that driver JVM memory is released between job steps."""

import platform
from unittest.mock import Mock

import pytest

from pitchlake import memory
from pitchlake.llm.frames import settle
from tests.support import assert_same_rows


@pytest.fixture
def cluster(spark, monkeypatch):
    """Patch the local session to simulate a cluster session with no prior memory release."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(memory, "_NEXT_RELEASE", {})
    return spark


@pytest.fixture
def trim(monkeypatch):
    trim_spy = Mock(wraps=memory.trim_native_memory)
    monkeypatch.setattr(memory, "trim_native_memory", trim_spy)
    return trim_spy


def test_staging_on_cluster_releases_unused_driver_memory(cluster, trim):
    jvm = cluster._jvm
    stale_object = jvm.java.lang.Object()
    weak_ref = jvm.java.lang.ref.WeakReference(stale_object)
    # A full GC promotes the object to the old generation, where minor GCs cannot collect it.
    jvm.System.gc()
    # Py4J's default detach is queued and could keep the object alive until after staging.
    stale_object._gateway_client.garbage_collect_object(
        stale_object._target_id, enqueue=False
    )

    staged_df = settle(cluster.range(3))

    assert weak_ref.get() is None
    assert trim.call_count == 1
    assert_same_rows(staged_df, [(0,), (1,), (2,)])


def test_native_memory_is_trimmed_on_glibc(spark):
    assert memory.trim_native_memory(spark) or platform.libc_ver()[0] != "glibc"


def test_memory_releases_are_throttled(cluster, trim, monkeypatch):
    for now, expected_calls in ((0, 1), (2, 1), (29, 1), (30, 2)):
        monkeypatch.setattr(memory, "monotonic", Mock(side_effect=[now, now + 1]))
        memory.release_idle_memory(cluster)
        assert trim.call_count == expected_calls


def test_local_session_skips_memory_release(spark, trim):
    settle(spark.range(3))
    assert not trim.called
