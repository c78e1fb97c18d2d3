"""Reference SQL definitions of the queries, used by the tests to validate the Spark implementations.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect. They deliberately use per-day expansion and
pairwise comparison: easy to read, far too slow for real data, and independent of the Spark implementation.

A definition can reference others:

- ``{name}`` expands to that definition as a subquery.
- ``{name old=new}`` does the same with ``new`` substituted for ``old``, to run a mart over other inputs.
- ``{name(a, b)}`` expands to an expression, with the arguments substituted for ``$1`` and ``$2``.
"""

import re
from functools import cache
from pathlib import Path

_SUBQUERY_PATTERN = re.compile(r"\{([a-z_]+)((?:\s+[a-z_]+=[a-z_]+)*)\}")
_EXPRESSION_PATTERN = re.compile(r"\{([a-z_]+)\(([^{}]*)\)\}")


@cache
def _read_definition(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _expand_expression(mention: re.Match) -> str:
    sql = _read_definition(mention[1])
    for position, argument in enumerate(mention[2].split(", "), start=1):
        sql = sql.replace(f"${position}", argument)
    return f"(\n{_EXPRESSION_PATTERN.sub(_expand_expression, sql)})"


def render_definition(name: str, **overrides: str) -> str:
    """Return the SQL for the definition ``name`` with all references expanded."""

    def expand_subquery(mention: re.Match) -> str:
        pairs = (pair.split("=") for pair in mention[2].split())
        inputs = {old: render_definition(new, **overrides) for old, new in pairs}
        return f"(\n{render_definition(mention[1], **overrides | inputs)})"

    return overrides.get(name) or _SUBQUERY_PATTERN.sub(
        expand_subquery,
        _EXPRESSION_PATTERN.sub(_expand_expression, _read_definition(name)),
    )
