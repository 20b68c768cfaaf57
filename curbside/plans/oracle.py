"""Oracle SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``sql/<query>.sql`` file reads views named after the tables
(``violations``, ``geo_attributes``, ``geo_incoming``) and may refer to shared
named results: ``clean_violations`` (``sql/clean_violations.sql``) and the
fragments in ``sql/fragments/<name>.sql``.  The loader prepends every named
result a statement uses, in dependency order, as common table expressions.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL = resources.files("curbside.plans").joinpath("sql")


def _strip(text: str) -> tuple[str, str]:
    """(leading comment lines, statement without them or a trailing semicolon)."""
    lines = text.strip().splitlines()
    head = [ln for ln in lines if ln.startswith("--")]
    body = "\n".join(ln for ln in lines if not ln.startswith("--")).strip().rstrip(";")
    return "\n".join(head), body


def _fragments() -> dict[str, str]:
    frags = {"clean_violations": _strip(_SQL.joinpath("clean_violations.sql").read_text())[1]}
    for f in _SQL.joinpath("fragments").iterdir():
        if f.name.endswith(".sql"):
            frags[f.name[:-4]] = _strip(f.read_text())[1]
    return frags


def _uses(body: str, name: str) -> bool:
    return re.search(rf"\b{re.escape(name)}\b", body) is not None


def _closure(body: str, frags: dict[str, str], exclude: str) -> list[str]:
    """Fragments ``body`` needs, dependencies first."""
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in frags:
            if dep != name and _uses(frags[name], dep):
                visit(dep)
        order.append(name)

    for name in frags:
        if name != exclude and _uses(body, name):
            visit(name)
    return order


def compose(body: str, frags: dict[str, str], exclude: str = "") -> str:
    """Prefix the named results ``body`` uses as CTEs, merged with its own WITH list."""
    needed = _closure(body, frags, exclude)
    if not needed:
        return body
    ctes = ",\n".join(f"{n} AS (\n{frags[n]}\n)" for n in needed)
    if body[:4].upper() == "WITH":
        rest = body[4:].lstrip()
        if rest[:9].upper() == "RECURSIVE":
            return f"WITH RECURSIVE {ctes},\n{rest[9:].lstrip()}"
        return f"WITH {ctes},\n{rest}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Query name -> self-contained DuckDB SQL."""
    frags = _fragments()
    out = {}
    for f in sorted(_SQL.iterdir(), key=lambda p: p.name):
        if not f.name.endswith(".sql"):
            continue
        name = f.name[:-4]
        comment, body = _strip(f.read_text())
        out[name] = f"{comment}\n{compose(body, frags, exclude=name)}"
    return out
