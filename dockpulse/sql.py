"""DuckDB statements that state what some jobs return, used to test them.

Each statement lives in a ``.sql`` file beside the job's code and reads the
source tables as views named after them (``station_snapshots``,
``live_readings``, ``delivered_files``, ``landing_manifest``).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def statement(name: str) -> str:
    """The statement stored as ``<name>.sql`` anywhere in the package."""
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()


def statements() -> dict[str, str]:
    """All stored statements by name."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
