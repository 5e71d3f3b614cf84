"""Models against exact local computations on the same inputs."""

from __future__ import annotations

import numpy as np
import pytest
from wharf.sinks.files import current_snapshot, publish_snapshot, read_snapshot


def test_snapshot_publish_is_atomic_and_versioned(spark, tmp_path):
    root = str(tmp_path / "table")
    publish_snapshot(spark.range(3), root)
    first = current_snapshot(spark, root)
    publish_snapshot(spark.range(5), root, sort_by=["id"])
    assert current_snapshot(spark, root) != first
    assert read_snapshot(spark, root).count() == 5
    assert spark.read.parquet(first).count() == 3
