"""Reference SQL of the report jobs, for checking them with DuckDB.

Each ``sql/<job>.sql`` states in plain SQL what the job of the same name
returns; it reads the clean rows as ``clean_subscribers``, defined once in
``sql/clean_subscribers.sql``. :func:`reference_sql` returns a
self-contained statement over the raw tables (``subscriber_extract``,
``extract_batches``, ``level_catalog``, ``retention_scenarios``).
"""

from __future__ import annotations

from importlib import resources

CLEAN_ROWS = "clean_subscribers"


def _read(name: str) -> str:
    return resources.files("churnscope.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("churnscope.plans").joinpath("sql")
    names = sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n != CLEAN_ROWS]


def reference_sql(name: str) -> str:
    """The statement for job ``name`` with the clean-rows definition inlined."""
    body_lines = _read(name).strip().rstrip(";").splitlines()
    while body_lines and body_lines[0].lstrip().startswith("--"):
        body_lines.pop(0)
    body = "\n".join(body_lines)
    lines = [ln for ln in _read(CLEAN_ROWS).splitlines() if not ln.lstrip().startswith("--")]
    clean = "\n".join("    " + ln for ln in lines if ln.strip())
    head = f"{CLEAN_ROWS} AS (\n{clean}\n)"
    if body[:4].upper() == "WITH":
        return f"WITH {head},\n{body[4:].lstrip()}"
    return f"WITH {head}\n{body}"
