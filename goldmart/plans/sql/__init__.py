"""Independent DuckDB statements of what each query returns, used to test the Spark plans.

``layers.sql`` defines the clean (``s_*``) and star-schema (``g_*``) layers
over the six source tables as common table expressions; every other file
is one query over them, named for what it computes; ``{include:name}``
inserts another file's query as a subquery. :func:`statement`
joins the two and fills in the reporting date.
"""

from __future__ import annotations

import datetime as _dt
import re
from pathlib import Path

HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _body(name: str) -> str:
    """Text of ``name`` with each ``{include:other}`` replaced by the text of ``other``."""
    return re.sub(r"\{include:(\w+)\}", lambda m: _body(m.group(1)), _text(name))


def statement(name: str, as_of: _dt.date) -> str:
    """Full DuckDB text of query ``name`` over views named like the six source tables."""
    layers = "\n".join(line for line in _text("layers").splitlines() if not line.startswith("--"))
    return f"WITH {layers}\n{_body(name)}".replace("{as_of}", f"DATE '{as_of.isoformat()}'")


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "layers")
