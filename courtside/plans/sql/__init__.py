"""DuckDB SQL stating what some named queries return, one file per query.

The SQL reads the stored tables registered as views under their own names
and serves as an independent check of the Spark plans.

Files whose name starts with an underscore hold shared common table
expressions; a statement includes one by naming it in braces, e.g.
``{_player_metric_terms}``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{(_[a-z_]+)\}")


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _expand(text: str) -> str:
    return _INCLUDE.sub(lambda m: _expand(_text(m.group(1))).rstrip("\n"), text)


def load(name: str) -> str:
    """The statement for ``name`` with its shared parts filled in."""
    return _expand(_text(name))
