"""DuckDB reference SQL for validating the queries against a second engine.

Each statement is stored in the ``sql`` directory of its query's package. It references archive
tables by name, and can also reference other statements as tables by their file names.
"""

import re
from collections.abc import Mapping, Sequence
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_duckdb_sql(
    name: str,
    table_overrides: Mapping[str, str] | None = None,
    extra_roots: Sequence[Path] = (),
) -> str:
    """Build a single query for the statement ``name``, with its dependencies included as CTEs.

    Args:
        table_overrides: Maps archive table names to the names of statements that replace them.
        extra_roots: Additional directories to search for packages with ``sql`` directories.
    """
    files = {
        file.stem: file
        for root in (_PACKAGE_DIR, *extra_roots)
        for file in root.glob("*/sql/*.sql")
    }
    files |= {
        table: files[override] for table, override in (table_overrides or {}).items()
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8").strip()
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if table in files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
