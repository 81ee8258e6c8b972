"""Reference implementations of each job's output in plain SQL (DuckDB dialect).

The queries live in each package's `sql` directory, one per file, and favour clarity over speed.
Tests compare job output against them. A query can reference other queries as tables by declaring
them as dependencies on a line that starts with `-- uses:`.
"""

import re
from collections.abc import Iterable
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent


def find_spec_files(folders: Iterable[Path] = (PACKAGE_FOLDER,)) -> dict[str, Path]:
    """Return the SQL files under `folders`, keyed by spec name (the file stem)."""
    return {
        path.stem: path for folder in folders for path in sorted(folder.rglob("*.sql"))
    }


def render_spec_sql(name: str, *extra_folders: Path) -> str:
    """Render spec `name` as a query over the source tables, inlining its dependencies as CTEs."""
    spec_files = find_spec_files([PACKAGE_FOLDER, *extra_folders])
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str) -> None:
        sql = spec_files[spec_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses:(.*)", sql, re.MULTILINE):
            for dependency in re.findall(r"\w+", line):
                add_cte(dependency)
        ctes.setdefault(spec_name, sql.strip())

    add_cte(name)
    ctes_sql = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"
