"""Predefined jobs over a directory of input tables. Each maps (spark, data_dir) to a DataFrame.

Jobs that persist data write to a new folder under ``spark.checkpoint.dir`` and return the data
they read back, so they also serve as end-to-end tests of the production code.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__) / "sql"


def has_expected_sql(name: str) -> bool:
    """Return whether the named job has a reference SQL query for its full result."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Return the reference DuckDB query that independently computes a job's expected result.

    An ``{{other}}`` placeholder in a file of the ``sql`` folder expands to the text of ``other.sql``.
    """
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: expected_sql(match[1]), template)
