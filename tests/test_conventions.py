"""Source conventions of the library: no overwrites, no local checkpoints, no Python UDFs."""

from __future__ import annotations

import pathlib
import re

import pytest

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "seismic_spark"
SOURCES = sorted(LIBRARY.rglob("*.py"))

FORBIDDEN = {
    "overwriting write": re.compile(r'mode\(\s*"overwrite"\s*\)'),
    "local checkpoint": re.compile(r"localCheckpoint"),
    "row-at-a-time Python UDF": re.compile(r"\bF\.udf\b|@udf\b|functions\.udf\b"),
    "pandas UDF": re.compile(r"pandas_udf|applyInPandas|mapInPandas"),
    "RDD API": re.compile(r"\.rdd\b|parallelize\("),
}


@pytest.mark.parametrize("path", SOURCES, ids=lambda p: str(p.relative_to(LIBRARY)))
def test_source_follows_conventions(path):
    text = path.read_text(encoding="utf-8")
    found = [name for name, pattern in FORBIDDEN.items() if pattern.search(text)]
    assert not found, f"{path.name}: {found}"
