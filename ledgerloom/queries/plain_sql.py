"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify the Spark results.

The SQL favours readability over performance and shares no logic with the Spark code. A file references another
file's result as ``{{name}}``. Use ``{{name(table=other)}}`` to evaluate it with the input ``table`` replaced by the
result of the file ``other``.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\(([\w=, ]+)\))?\}\}")


class SqlFiles:
    """The bundled ``.sql`` files and those in ``extra_dirs``, indexed by name."""

    def __init__(self, *extra_dirs: Path):
        sql_dirs = [Path(__file__).parent / "sql", *extra_dirs]
        self._paths = {
            path.stem: path for sql_dir in sql_dirs for path in sql_dir.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._paths

    def statement(self, name: str) -> str:
        """Build a self-contained statement for ``name``, with each dependency as a common table expression (CTE)."""
        cte_aliases: dict[tuple[str, str], str] = {}

        def register_cte(query_name: str, table_overrides: dict[str, str]) -> str:
            def resolve_include(match: re.Match) -> str:
                substitutions = re.findall(r"(\w+)=(\w+)", match[2] or "")
                return register_cte(
                    match[1],
                    table_overrides
                    | {
                        table: register_cte(source, table_overrides)
                        for table, source in substitutions
                    },
                )

            body = _INCLUDE_PATTERN.sub(
                resolve_include, self._paths[query_name].read_text(encoding="utf-8")
            )
            for table, replacement in table_overrides.items():
                body = re.sub(rf"\b{table}\b", replacement, body)
            return cte_aliases.setdefault(
                (query_name, body), f"{query_name}_{len(cte_aliases)}"
            )

        result_alias = register_cte(name, {})
        ctes = ",\n".join(
            f"{alias} AS (\n{body})" for (_, body), alias in cte_aliases.items()
        )
        return f"WITH {ctes}\nSELECT * FROM {result_alias}"
