"""Plan-shaping helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def projection_barrier(df: DataFrame) -> DataFrame:
    """Keep the optimizer from substituting this frame's column expressions into later filters.

    Filters above are not pushed below a generator's output, so wide expressions built
    from shared intermediate columns (JSON binding, validation chains) are evaluated once
    per row instead of being copied into every predicate that reads them. The generator
    emits exactly one row per input row and runs inside whole-stage codegen.
    """
    cols = df.columns
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    return df.select(F.inline(F.array(packed)))
