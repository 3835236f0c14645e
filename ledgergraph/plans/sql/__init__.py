"""DuckDB SQL that states what the jobs return, over the stored tables
registered as views under their names.  Each ``<name>.sql`` file holds the
final query of one job; unless its first line reads ``-- standalone`` it
builds on the shared definitions in ``ledger_ctes.sql``.  The tests compare every job with its statement."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = "ledger_ctes.sql"


def statement(name: str) -> str:
    """The complete SQL statement for the job ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    if body.startswith("-- standalone"):
        return body
    return (_HERE / _SHARED).read_text() + "\n" + body


def job_statements() -> dict[str, str]:
    """Every job that has a statement, keyed by job name."""
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.name != _SHARED}
