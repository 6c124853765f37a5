"""Reference SQL (DuckDB dialect) stating what each batch job returns.

Each ``sql/<job>.sql`` file is written in the plainest form -- global windows, direct
joins -- over views named after the tables, independently of how the Spark job computes
the same result. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference query."""
    folder = resources.files("score_audit.plans") / "sql"
    return {f.name[: -len(".sql")]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
