"""Export-file parsing, status lines, rejects and glob listing."""

from __future__ import annotations

import pytest

from tests import reference as ref
from wharf.operators import logs as logops
from wharf.plans import logs as logplans
from wharf.session import read_table

# Made-up export files for the test: three good entries and broken variants.
SAMPLE = '{\n  "insertId": "%s",\n  "httpRequest": {\n    "status": %s\n  }\n}'
FILES = {
    "a.json": SAMPLE % ("00c0ffee00000000000000a1", "200"),
    "b.json": SAMPLE % ("00c0ffee00000000000000b2", "404"),
    "c.json": SAMPLE % ("00c0ffee00000000000000c3", "301"),
    "noid.json": '{"httpRequest": {"status": 200}}',
    "nullid.json": '﻿  {"insertId": null, "httpRequest": {"status": 503, "latency": "1.5s"}}\r\n',
    "nohttp.json": '{"insertId": "x"}',
    "nostatus.json": '{"insertId": "x", "httpRequest": {}}',
    "nullstatus.json": '{"insertId": "x", "httpRequest": {"status": null}}',
    "textstatus.json": '{"insertId": "x", "httpRequest": {"status": "404"}}',
    "floatstatus.json": '{"insertId": "x", "httpRequest": {"status": 404.0}}',
    "cut.json": '{"insertId": "x", "httpRequest": {"sta',
    "array.json": '[{"insertId": "x", "httpRequest": {"status": 200}}]',
    "empty.json": "",
    "blank.json": "  \n ",
    "trailing.json": '{"httpRequest": {"status": 200}} {"x": 1}',
}


def _files(spark):
    return spark.createDataFrame([(p, len(c.encode()), c) for p, c in FILES.items()], "path string, size_bytes long, content string")


def test_status_lines_and_rejects(spark):
    lines = {r["path"]: r["line"] for r in logops.log_lines(_files(spark)).collect()}
    assert lines == {"a.json": "00c0ffee00000000000000a1:  200", "b.json": "00c0ffee00000000000000b2:  404",
                     "c.json": "00c0ffee00000000000000c3:  301", "noid.json": "null:  200", "nullid.json": "null:  503"}
    rejects = {r["path"]: r["reason"] for r in logops.log_rejects(_files(spark)).collect()}
    assert set(rejects) == set(FILES) - set(lines)
    assert rejects["empty.json"] == "empty" and rejects["array.json"] == "not an object"
    assert rejects["textstatus.json"] == "status not an integer" and rejects["nohttp.json"] == "no httpRequest"
    entries = {r["path"]: r for r in logops.parse_log_entries(_files(spark)).collect()}
    assert entries["nullid.json"]["latency_seconds"] == 1.5


def test_classification_matches_reference_on_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        files = read_table(spark, folder, "log_files")
        pdf = files.select("path", "content").toPandas()
        expected = {}
        for row in pdf.itertuples():
            r = ref.log_line(row.content)
            if r is not None:
                iid, status = r
                expected[row.path] = f"{'null' if iid is None else iid}:  {status}"
        got = {r["path"]: r["line"] for r in logops.log_lines(files).collect()}
        assert got == expected, folder
        rejected = {r["path"] for r in logops.log_rejects(files).collect()}
        assert rejected == set(pdf["path"]) - set(expected)


def test_glob_translation():
    rx = logplans.glob_to_regex("exports/requests/2026/05/0[45]/*/*.json")
    import re
    pat = re.compile(rx.replace(r"\z", "$"))
    assert pat.match("exports/requests/2026/05/04/10/entry 0000000044 (copy).json")
    assert pat.match("exports/requests/2026/05/05/00/_hidden.json")
    assert not pat.match("exports/requests/2026/05/06/00/a.json")
    assert not pat.match("exports/requests/2026/05/04/00/x/a.json")


def test_scan_file_glob_fails_on_no_match(spark, sf001):
    assert logplans.scan_file_glob(spark, sf001).count() > 0
    with pytest.raises(FileNotFoundError):
        logplans.scan_file_glob(spark, sf001, "nothing/*.json")
