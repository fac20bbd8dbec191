"""Load the DuckDB reference SQL for a job's output from the ``.sql`` file named after the job.

The SQL is written for clarity rather than scale, over views named after the input tables. The tests
compare each job's output with its reference query, if it has one.

A ``-- uses: a, b`` directive exposes the results of other files under their names. With
``-- uses: a(b)``, the table or file ``b`` is substituted for ``$relation`` in file ``a``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _files()


def load_sql(name: str) -> str:
    """Load the named SQL file with its dependencies inlined."""
    return inline_dependencies(_files()[name].read_text(encoding="utf-8"))


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    dependencies = [
        dep for line in _USES_PATTERN.findall(statement) for dep in line.split(", ")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{dep.partition('(')[0]} AS {_relation(dep)}" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_USES_PATTERN.sub('', statement)})\n"


def _relation(dependency: str) -> str:
    name, _, argument = dependency.partition("(")
    if not has_sql(name):
        return name
    statement = load_sql(name)
    if argument:
        statement = statement.replace(
            "$relation", _relation(argument.removesuffix(")"))
        )
    return f"(\n{statement})"
