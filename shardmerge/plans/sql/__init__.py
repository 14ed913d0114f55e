"""DuckDB SQL stating what each job returns, one file per job.

The files run over the input tables registered as views under their own
names (``player``, ``tong``, ``merge_plan``, ...). Tests run the Spark job and
the SQL on the same data and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
