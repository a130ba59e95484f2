"""The library and its tests stand alone: they never import the entry module or its checks folder."""

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parents[1]
IMPORT = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)


def test_no_imports_of_entry_or_checks():
    offenders = [
        str(path.relative_to(ROOT))
        for folder in ("catalog_insights", "tests")
        for path in (ROOT / folder).rglob("*.py")
        if IMPORT.search(path.read_text(encoding="utf-8"))
    ]
    assert offenders == []
