"""Reference SQL (DuckDB dialect) that defines each job's expected output for the tests.

Inside a `.sql` file, `${name}` expands to the contents of `name.sql`. Files whose names end in `_rule` are
query fragments: they read a relation that the including file must define, as documented in their headers.
"""

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(name: str) -> str:
    """Load `name.sql` and recursively expand its includes into a single statement over the input tables."""
    return _INCLUDE_PATTERN.sub(
        lambda match: "\n" + load_sql_definition(match[1]),
        _find_sql_files()[name].read_text("utf-8"),
    )


def has_sql_definition(name: str) -> bool:
    """Return whether the job has reference SQL. Estimates, fitted models and unconstrained random draws have none."""
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Traversable]:
    subdirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    resources = (resource for subdir in subdirs for resource in subdir.iterdir())
    return {
        resource.name.removesuffix(".sql"): resource
        for resource in resources
        if resource.name.endswith(".sql")
    }
