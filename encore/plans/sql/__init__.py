"""DuckDB statements that state what a job returns, one file per result.

They read the same tables, registered as views under their names, and serve
the tests as an independent check of the Spark plans. ``{{name}}`` in a statement
stands for the result of another one, ``{{> name}}`` for its text.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """The DuckDB statement computing the result called ``name``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    text = re.sub(r"\{\{> (\w+)\}\}", lambda other: statement(other[1]), text)
    return re.sub(r"\{\{(\w+)\}\}", lambda other: f"(\n{statement(other[1])}\n)", text)


def available() -> list[str]:
    """Names of all statements."""
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(__package__).iterdir()
        if entry.name.endswith(".sql")
    )
