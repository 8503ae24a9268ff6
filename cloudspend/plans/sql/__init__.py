"""DuckDB SQL stating what some jobs return, used to test them.

Each file holds one SELECT over the source tables (registered as views under their
own names). Some also read `billing_fact`, `billing_summary_all_accounts` or `ai_billing`,
which the tests register as Spark computes them; these have cases worked out by hand.
`{{name}}` includes another file as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def sql_text(name: str) -> str:
    """The SQL of `name`.sql with its includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"(\n{sql_text(m.group(1))}\n)", text)


def available() -> list[str]:
    """Names of all SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
