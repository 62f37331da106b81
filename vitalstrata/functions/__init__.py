"""Scalar functions composed of Spark built-ins. Invalid input yields null rather than an error.

Each takes and returns Spark SQL strings, so they can be nested and a whole expression is sent to the JVM in one
call rather than one per operator. Use them in `selectExpr` and `where`, or through `named_exprs`:

    df.select("subject_id", *named_exprs(date=local_date("start_time", "start_utc_offset_s")))
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def string_literal(text: str) -> str:
    """Quote `text` as a SQL string literal. Dollar signs are escaped to prevent Spark's ${variable} substitution."""
    return (
        "'"
        + text.translate({ord("\\"): r"\\", ord("'"): r"\'", ord("$"): r"\u0024"})
        + "'"
    )
