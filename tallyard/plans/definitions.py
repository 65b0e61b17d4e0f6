"""Reference queries in DuckDB SQL, written against views named after the input tables.

Each definition is stored in ``sql/<name>.sql`` next to its query's code and can include another
definition with ``{{name}}``. Jobs never run this SQL; it is only used to validate results.
"""

import functools
import re
from pathlib import Path


@functools.cache
def definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition, keyed by name."""
    package_dir = Path(__file__).resolve().parent.parent
    return {path.stem: path for path in sorted(package_dir.glob("**/sql/*.sql"))}


def sql_definition(name: str) -> str:
    """Return the SQL for the named query function, with includes expanded recursively."""
    template = definition_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: sql_definition(match[1]), template)
