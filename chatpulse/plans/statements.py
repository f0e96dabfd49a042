"""DuckDB statements of what the jobs compute, kept as independent checks.

Each ``sql/<name>.sql`` file states one job's result directly from its
definition (running maxima, ``NOT EXISTS`` for repeats, explicit window
enumeration) over tables registered under their own names, so it shares no
formulation with the Spark plans.  A line ``-- include: <fragment>`` pulls in
the common table expressions of another file.
"""

from __future__ import annotations

import os
import re

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.MULTILINE)


def statement(name: str) -> str:
    """The DuckDB statement for job ``name`` with includes expanded."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return _INCLUDE.sub(lambda m: statement(m.group(1)), text)


def available() -> list[str]:
    """Names of the complete statements (fragments start with a comment, not ``WITH``/``SELECT``)."""
    names = []
    for file in sorted(os.listdir(_SQL_DIR)):
        if file.endswith(".sql"):
            name = file[:-4]
            body = "\n".join(line for line in statement(name).splitlines() if not line.startswith("--")).lstrip()
            if body.upper().startswith(("WITH", "SELECT")):
                names.append(name)
    return names
