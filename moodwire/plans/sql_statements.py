"""DuckDB SQL stating what the SQL-expressible jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of that name
over the input tables registered as views under their own names.  The
test suite runs both and compares them; queries whose result depends on a
fitted model or on stream state have no file.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    folder = resources.files("moodwire.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
