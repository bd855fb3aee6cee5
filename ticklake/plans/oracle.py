"""Reference SQL kept beside the jobs as an independent statement of results.

Each ``sql/<job>.sql`` file computes what the job of the same name returns,
written for DuckDB over the stored tables registered as views under their own
names.  Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("ticklake.plans").joinpath("sql")
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }
