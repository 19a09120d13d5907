"""Reference DuckDB SQL that specifies each query's expected result over the exported tables.

A query ``name`` in a package's ``queries`` module is specified by ``sql/name.sql`` in the same package, and
the tests assert that both return the same result. The SQL favors clarity over performance.
Shared macros are defined in ``sql/terms.sql`` and called as ``@macro`` or ``@macro(a, b)``.
"""

import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from string import Template

_MACRO_DEFINITION_PATTERN = re.compile(
    r"^-- @(\w+)(?:\((.*?)\))?:.*\n((?:(?!-- @).*\n)*)", re.MULTILINE
)
_MACRO_CALL_PATTERN = re.compile(r"@(\w+)(?:\(([^()]*)\))?")


def _split_names(text: str | None) -> list[str]:
    return [name.strip() for name in text.split(",")] if text else []


@cache
def _load_macros() -> dict[str, tuple[list[str], Template]]:
    text = (files("survey_lake") / "sql" / "terms.sql").read_text("utf-8")
    return {
        name: (_split_names(parameters), Template(body.strip()))
        for name, parameters, body in _MACRO_DEFINITION_PATTERN.findall(text)
    }


def expand_macros(sql: str) -> str:
    """Recursively expand every macro call in a SQL statement."""

    def expand_call(match: re.Match) -> str:
        parameters, body = _load_macros()[match[1]]
        return f"({expand_macros(body.safe_substitute(dict(zip(parameters, _split_names(match[2]), strict=True))))})"

    return _MACRO_CALL_PATTERN.sub(expand_call, sql)


def get_spec_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if its result is approximate or cannot be expressed in SQL."""
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return expand_macros(sql_file.read_text("utf-8")) if sql_file.is_file() else None
