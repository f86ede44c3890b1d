"""Array expressions that scale to very long arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)

from panelmill.functions.expressions import let


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array of longs.

    Appending one sum at a time would copy the array for each element. Instead, a Hillis-Steele scan adds the array
    to itself shifted by 1, 2, 4 and so on, which takes O(log n) passes.
    """

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial)).cast("int")), initial, add_shifted
        )

    return let(values, scan)
