"""Small sets encoded as bigint bitmasks, which Spark can hash-aggregate."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

WORD_BITS = 64


def one_bit(position: Column) -> Column:
    """Return a bitmask with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)
