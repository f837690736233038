"""Reference DuckDB SQL definitions of each job's output, used for documentation and testing.

A job's definition is stored in ``sql/<function name>.sql`` next to its module. A ``$name`` placeholder
expands to one of the regex patterns below or to the common table expressions in ``feedgate/sql/<name>.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_PATTERNS = {
    "double": (
        r"'(?i)[\x00-\x20]*([+-]?((([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)|inf|infinity)|nan)[\x00-\x20]*'"
    ),
    "plain_number": r"'-?[0-9]+(\.[0-9]+)?'",
    "day": "'([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}'",
    "padding": r"'^[\x00-\x20]+|[\x00-\x20]+$'",
}


def get_sql_definition(job: Callable) -> str | None:
    """Return the reference SQL over the job's input tables, or None if its output is approximate or model-based."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.exists():
        return None
    shared_ctes = {
        path.stem: _render_template(path, _PATTERNS)
        for path in (Path(__file__).parent / "sql").glob("*.sql")
    }
    return _render_template(sql_path, _PATTERNS | shared_ctes)


def _render_template(path: Path, substitutions: dict[str, str]) -> str:
    return Template(path.read_text(encoding="utf-8").strip()).safe_substitute(
        substitutions
    )
