"""DuckDB statements that state what many jobs return, used to test them.

Each ``sql/<name>.sql`` file beside the code of a job holds one statement over
the input tables registered as views under their table names, with the job's
default parameters written in.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = ("operators/sql", "sources/sql", "plans/sql")


def load() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for path in sorted((_HERE / folder).glob("*.sql")):
            out[path.stem] = path.read_text(encoding="utf-8")
    return out


ORACLES = load()
