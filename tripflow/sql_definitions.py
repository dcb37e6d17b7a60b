"""Reference SQL (DuckDB dialect) defining the expected result of each query.

Each statement is stored in the ``sql`` folder of its query's package, and the tests compare their results.
A ``${name}`` placeholder expands to the statement with that name.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
DEFINED_NAMES = frozenset(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding references to other statements."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: load_sql_definition(ref) for ref in template.get_identifiers()}
    )
