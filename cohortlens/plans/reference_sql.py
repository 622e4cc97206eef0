"""Reference SQL of the jobs, as plain SQL over the raw tables.

Each ``<name>.sql`` file beside this module states in standard SQL what the
job of the same name returns with its default parameters.  Tests run it with
DuckDB over the same Parquet files (registered as views under the table
names) and compare the rows with the Spark job.  A file may reuse another
file's query as a sub-select by writing ``{{other_name}}``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The complete SQL text for ``name`` with includes expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text).strip()


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
