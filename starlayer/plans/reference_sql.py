"""SQL statements of what the checks and reports return, for comparing the
Spark plans with another engine.

Each ``<name>.sql`` file beside this module states one query over the raw
tables and, where it needs them, the clean and dimensional tables that
:data:`LAYER_TABLES` names.
"""

from __future__ import annotations

import re
from importlib.resources import files

from starlayer.schemas import GOLD, SILVER

_HERE = files(__package__)

LAYER_TABLES = (*SILVER, *GOLD, "customer_rows", "sales_star")


def available() -> list[str]:
    return sorted(p.name.removesuffix(".sql") for p in _HERE.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def layers_read(name: str) -> list[str]:
    """The clean and dimensional tables that a statement reads."""
    return [t for t in LAYER_TABLES if re.search(rf"(FROM|JOIN)\s+{t}\b", reference_sql(name))]
