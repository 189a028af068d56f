"""Rounding expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from keelgap.functions import Operand, sql


def to_millimetres(metres: Operand) -> Column:
    """Round a distance to integer millimetres so floating-point error cannot break ties."""
    return expr(f"floor({sql(metres)} * 1000 + 0.5D)")


def round_half_up(value: Operand, decimals: int) -> Column:
    """Round like SQL's ``round``, using ``rint`` as a fast path except near halfway values.

    ``round`` allocates a decimal object per row, which is too slow to run on every fix.
    """
    scale = 10**decimals
    scaled = f"{sql(value)} * {scale}"
    # Adding 0 turns -0.0 into 0.0.
    return expr(
        f"if(abs({scaled} - rint({scaled})) < 0.499D, rint({scaled}) / {scale} + 0D, "
        f"round({sql(value)}, {decimals}))"
    )
