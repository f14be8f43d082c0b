"""Independent SQL statements of what the plans compute, for checking them.

Each ``<name>.sql`` file beside the plans states one result in plain SQL
over the raw tables (as views named after them).  A first line
``-- uses: a, b`` makes the views ``a`` and ``b`` (other such files)
available, so statements compose the way the plans do.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).resolve().parent


@cache
def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    first = _text(name).lstrip().splitlines()[0]
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The full statement for ``name`` with every view it uses inlined as a CTE."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _text(name).rstrip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).rstrip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
