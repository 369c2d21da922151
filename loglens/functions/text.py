"""Text predicates that follow Unicode rules rather than ASCII ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s and \d cover Unicode white space and decimal digits.
NON_BLANK = r"(?U)\S"


def is_blank(c: Column) -> Column:
    """True for null, empty, or text made only of Unicode white space (a lone tab included)."""
    return c.isNull() | ~c.rlike(NON_BLANK)


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (Spark's trim only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
