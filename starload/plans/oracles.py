"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``sql/<query>.sql`` is an independent statement of a query's result over
the raw input tables, used to check the Spark jobs.  A file whose first line is
``-- uses: <base>`` is prefixed with the common table expressions of
``sql/<base>.sql`` (the cleaned inputs, wide fact and clean layer).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
BASES = {"cleaned_inputs"}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def compose(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        base = _strip_comments((SQL_DIR / f"{first.split(':', 1)[1].strip()}.sql").read_text())
        body = _strip_comments(text).strip()
        joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
        return f"WITH {base.strip()}{joiner}{body}\n"
    body = _strip_comments(text).strip()
    if not body.upper().startswith("SELECT"):
        body = f"WITH {body}"
    return body + "\n"


def oracle_queries() -> dict[str, str]:
    return {p.stem: compose(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in BASES}
