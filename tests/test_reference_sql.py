"""Queries against their DuckDB reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import duck
from wharf.plans import logs


def test_rejected_log_files_match(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = {r["path"] for r in logs.log_reject_report(spark, path).collect()}
    assert got == set(duck(path, logs.REJECTED_FILES_SQL)["path"])
