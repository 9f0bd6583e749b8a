"""DuckDB statements of job results, one `<job>.sql` file per job that SQL can state.

Each statement reads the stored tables as views named after them and returns the
same rows as the job of that name; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
