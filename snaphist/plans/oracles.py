"""Reference SQL for DuckDB, one file per query in ``sql/`` beside this module.

Each ``sql/<name>.sql`` states, as plain predicates, joins and window
functions over the input tables (registered as views under their names),
what the query of the same name returns.  Files starting with ``_`` are
shared fragments, spliced in where a query names them in braces.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _fragments() -> dict[str, str]:
    frags = {p.stem.lstrip("_"): p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}
    frags["read_history_csv"] = (SQL_DIR / "read_history_csv.sql").read_text().strip()
    return frags


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def sql(name: str) -> str:
    """The reference SQL of one query, fragments spliced in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for frag, body in _fragments().items():
        text = text.replace("{" + frag + "}", _strip_comments(body))
    return text


def all_sql() -> dict[str, str]:
    return {p.stem: sql(p.stem) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
