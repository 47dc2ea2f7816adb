"""DuckDB SQL that states what the relational jobs return.

Each ``NAME.sql`` file beside this module computes the result of the job of
the same name over the Parquet tables registered as views under their table
names. The SQL is written as a plain step-by-step cascade (windows, left
joins, CASE chains) rather than in the shape of the Spark plans, so that it
checks them independently. Shared steps live in ``_common.sql`` and are
pulled in with a ``-- include: _common`` line.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    lines = []
    for line in text.splitlines():
        if line.strip().startswith("-- include:"):
            lines.append(load(line.split(":", 1)[1].strip()).rstrip().rstrip(";"))
        else:
            lines.append(line)
    return "\n".join(lines)


def oracle_queries() -> dict[str, str]:
    """Every job with SQL, by name."""
    return {p.stem: load(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
