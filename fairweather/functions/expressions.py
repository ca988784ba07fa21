"""Helpers for rendering Python values and column names as SQL, and for passing SQL expressions to DataFrame methods."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float | None


def literal(value: Scalar) -> str:
    """Render a SQL literal. Floats are marked as doubles, because SQL parses a bare ``1.5`` as a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
            + "'"
        )
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def quoted(name: str) -> str:
    """Quote a column name with backticks, so it can contain spaces, dots or accents."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def row_hash(names: Sequence[str], *salt: int) -> str:
    """Compute a 64-bit hash of the given columns. Null flags are included because ``xxhash64`` skips nulls."""
    null_flags = (f"isnull({quoted(name)})" for name in names)
    return f"xxhash64({', '.join([*map(literal, salt), *map(quoted, names), *null_flags])})"


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``, as in ``agg(*named_columns(days="count(*)"))``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
