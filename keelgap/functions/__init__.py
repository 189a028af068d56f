"""Column expressions that use only Spark built-in functions and run in the JVM.

An operand is a column name, a SQL expression over columns, or a number. Expressions are built
as SQL strings, which take a single Py4J call instead of one call per operator.
"""

Operand = str | float


def sql(operand: Operand) -> str:
    """Format an operand as a SQL subexpression; numbers become double literals."""
    if not isinstance(operand, str):
        return f"({float(operand)!r}D)"
    return operand if operand.isidentifier() else f"({operand})"
