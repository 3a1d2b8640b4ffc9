"""Reference DuckDB SQL definitions of the predefined queries.

Each package keeps them in `sql/<name>.sql`, written for clarity rather than speed; the tests
compare every Spark query with its definition. A definition references input tables by name and
other definitions as `{{name}}`. `{{name old=new}}` substitutes a dependency at every depth, such as
`settings=follow_up_settings` for a different as-of date. A replacement is itself subject only to
the substitutions declared before it, not to its own or later ones. `old=new*3` applies the
substitution three times.
"""

import re
from functools import cache
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\{\{(\w+)([^}]*)\}\}")
_SUBSTITUTION_PATTERN = re.compile(r"(\w+)=(\w+)(?:\*(\d+))?")

_Substitutions = tuple[tuple[str, str], ...]


def load_sql_definition(name: str) -> str:
    """Return the named definition as an executable SQL statement."""
    return inline_dependencies("SELECT * FROM {{" + name + "}}")


def inline_dependencies(statement: str, **overrides: str) -> str:
    """Prepend the statement's dependencies as CTEs, resolved from `overrides` or SQL files."""
    aliases: dict[str, str] = {}

    @cache
    def register_cte(name: str, substitutions: _Substitutions) -> str:
        for index, (old, new) in reversed(list(enumerate(substitutions))):
            if old == name:
                return register_cte(new, substitutions[:index])
        body = expand_references(
            overrides.get(name) or _read_sql_file(name), substitutions
        )
        return aliases.setdefault(body, f"{name}_{len(aliases)}")

    def expand_references(sql: str, substitutions: _Substitutions) -> str:
        def resolve_reference(match: re.Match) -> str:
            parsed = _SUBSTITUTION_PATTERN.findall(match[2])
            added = [
                (old, new) for old, new, count in parsed for _ in range(int(count or 1))
            ]
            return register_cte(match[1], (*substitutions, *added))

        return _REFERENCE_PATTERN.sub(resolve_reference, sql)

    main_query = expand_references(statement, ())
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{body})" for body, alias in aliases.items()
    )
    return f"WITH {ctes}\n{main_query}"


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return bool(_find_sql_files(name))


def _find_sql_files(name: str) -> list[Path]:
    return list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))


@cache
def _read_sql_file(name: str) -> str:
    files = _find_sql_files(name)
    if len(files) != 1:
        raise LookupError(f"expected one SQL definition of {name}, found {len(files)}")
    return files[0].read_text(encoding="utf-8")
