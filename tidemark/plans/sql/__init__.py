"""DuckDB statements that state what some queries return.

They are independent restatements used to test the Spark jobs on the
bundled tables (registered as views under their table names).  A file may
use ``{envelopes}`` or ``{live}``, shared common-table expressions that
type the raw topic dump or the enriched topic and its working set.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The statement for one query, with shared parts filled in."""
    body = _text(name)
    for part in ("envelopes", "live"):
        if "{" + part + "}" in body:
            shared = _text("_" + part).split("\n", 2)[2].strip()
            body = body.replace("{" + part + "}", shared)
    return body


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
