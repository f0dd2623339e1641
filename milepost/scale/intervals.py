"""Join keys for point-in-interval range joins over intervals of any length."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_distinct, coalesce, shiftright, when

_FINEST_BITS = 23  # about eight seconds, in microseconds
_BITS_PER_LEVEL = 4


class IntervalIndex:
    """Hierarchical time buckets, with each level 16 times as wide as the previous one.

    An interval is indexed at the finest level whose buckets are at least as long as it is, so it
    spans at most two buckets. A timestamp probes one bucket per level. An equi-join on the bucket
    therefore matches each enclosing interval exactly once, with few false positives. Times are in
    microseconds.
    """

    def __init__(self, longest: int):
        coarsest_bits = max(int(longest).bit_length(), _FINEST_BITS)
        self._levels = range(
            _FINEST_BITS, coarsest_bits + _BITS_PER_LEVEL, _BITS_PER_LEVEL
        )

    def periods_of_interval(self, start: Column, end: Column) -> Column:
        """Return the one or two buckets that index the closed interval ``[start, end]``."""
        buckets_by_level = (
            when(
                end - start < 1 << bits,
                array(_time_bucket(start, bits), _time_bucket(end, bits)),
            )
            for bits in self._levels
        )
        return array_distinct(coalesce(*buckets_by_level))

    def periods_of_instant(self, ts: Column) -> Column:
        """Return the buckets to probe for intervals containing ``ts``."""
        return array(*(_time_bucket(ts, bits) for bits in self._levels))


def _time_bucket(ts: Column, bits: int) -> Column:
    return shiftright(ts, bits) * 64 + bits
