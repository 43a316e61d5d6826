"""Reference implementations of the queries in DuckDB SQL.

Each package keeps them in its ``sql`` folder, one file per result, named after the query. They are
written for clarity, not speed, and the tests validate the Spark jobs against them.

A file declares its dependencies with a directive such as ``-- uses: lead_status, best_touch``. To
describe a different warehouse state, it can override a table with a directive such as
``-- with: leads = sync_crm_leads``: all its dependencies then read that result instead of the
stored table.
"""

from pathlib import Path

SQL_LIBRARY_DIR = Path(__file__).parent


class SqlDefinitions:
    """Registry of the SQL files under the given folders, indexed by name."""

    def __init__(self, *folders: Path) -> None:
        self._files = {
            file.stem: file for folder in folders for file in folder.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str, existing_tables: frozenset[str] = frozenset()) -> str:
        """Build one statement for ``name``, inlining dependencies not in ``existing_tables``."""
        query = self._text(name)
        overrides = dict(
            item.split(" = ") for item in _parse_labelled_list(query, "with")
        )
        ctes = {table: f"SELECT * FROM new_{table}" for table in overrides}
        self._add_used(query, ctes, existing_tables.union(overrides))
        override_ctes = {
            f"new_{table}": self.sql(source, existing_tables)
            for table, source in overrides.items()
        }
        return _prepend_ctes(override_ctes, _prepend_ctes(ctes, query))

    def _text(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8").strip()

    def _add_used(
        self, query: str, ctes: dict[str, str], existing_tables: frozenset[str]
    ) -> None:
        for name in _parse_labelled_list(query, "uses"):
            if name in ctes or name in existing_tables:
                continue
            dependency_sql = self._text(name)
            if _parse_labelled_list(dependency_sql, "with"):
                ctes[name] = self.sql(name, existing_tables)
            else:
                self._add_used(dependency_sql, ctes, existing_tables)
                ctes[name] = dependency_sql


def _prepend_ctes(ctes: dict[str, str], query: str) -> str:
    clauses = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{query}\n)" if ctes else query


def _parse_labelled_list(text: str, label: str) -> list[str]:
    prefix = f"-- {label}: "
    lines = (
        line.removeprefix(prefix)
        for line in text.splitlines()
        if line.startswith(prefix)
    )
    return [item for line in lines for item in line.split(", ")]
