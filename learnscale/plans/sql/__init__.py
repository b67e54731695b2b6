"""Reference SQL for queries whose result SQL can state, one file per query.

Each file is DuckDB SQL over the input tables registered as views under their
table names; tests compare the Spark jobs with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
