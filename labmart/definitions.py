"""Reference SQL definitions of the queries.

Most queries have a ``sql/<query>.sql`` file that computes the same result in DuckDB SQL, without
optimizing for scale. It is the query's exact specification, and tests compare the Spark job to it.
A ``-- include <name>`` line expands to the common table expressions in ``sql/<name>.sql``.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Return the SQL definition of the query ``name`` with all includes expanded."""
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return expand_includes(path.read_text(encoding="utf-8"))
    raise KeyError(f"There is no SQL definition of {name}.")


def expand_includes(sql: str) -> str:
    """Replace each include directive with the SQL it references."""
    return _INCLUDE_PATTERN.sub(lambda match: load_sql_definition(match[1]), sql)
