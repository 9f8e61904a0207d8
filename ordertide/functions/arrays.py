"""Column expressions for summing array elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column | str, element_type: str = "long") -> Column:
    """Sum an array whose elements have the given type, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast(element_type), lambda acc, x: acc + x)
