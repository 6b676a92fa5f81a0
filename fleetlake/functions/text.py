"""String formatting expressions for storage reports."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, replace, when

# Size units in powers of 1024, and the threshold for switching to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
NEXT_UNIT_AT = 10240

_PLAIN_IDENTIFIER = r"\A[a-z_][a-z0-9_]*\z"


def pretty_size_sql(size_col: str) -> str:
    """Build the SQL expression that ``pretty_size`` uses for the byte count in ``size_col``."""
    branches = []
    for power, unit in enumerate(SIZE_UNITS):
        scaled_size = f"((CAST(`{size_col}` AS DECIMAL(30, 0)) + {1024**power // 2}) DIV {1024**power})"
        condition = (
            "ELSE"
            if unit == SIZE_UNITS[-1]
            else f"WHEN {scaled_size} < {NEXT_UNIT_AT} THEN"
        )
        branches.append(f"{condition} CAST({scaled_size} AS STRING) || ' {unit}'")
    return f"CASE {' '.join(branches)} END"


def pretty_size(size_col: str) -> Column:
    """Format a byte count as text such as ``2048 kB``, rounded half up in the first unit that fits."""
    return expr(pretty_size_sql(size_col))


def quote_identifier(name: Column) -> Column:
    """Wrap ``name`` in double quotes, unless it is a plain lowercase SQL identifier."""
    quote = lit('"')
    quoted = concat(quote, replace(name, quote, lit('""')), quote)
    return when(name.rlike(_PLAIN_IDENTIFIER), name).otherwise(quoted)


def qualified_name(schema_name: Column, name: Column) -> Column:
    """Return ``schema.name``, quoting each part as needed."""
    return concat(quote_identifier(schema_name), lit("."), quote_identifier(name))
