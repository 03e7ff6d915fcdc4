"""Static guards on the library: no patterns that break at scale."""

import pathlib
import re

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "feedworks"


def _sources():
    for path in sorted(LIBRARY.rglob("*.py")):
        yield path.relative_to(LIBRARY).as_posix(), path.read_text(encoding="utf-8")


def test_no_local_checkpoints_rdds_or_cross_joins():
    for name, text in _sources():
        for bad in ("localCheckpoint", ".rdd.", "crossJoin", 'how="cross"', "@udf", "F.udf("):
            assert bad not in text, f"{bad} in {name}"
