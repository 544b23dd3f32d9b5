"""Short fingerprints whose agreement estimates the Jaccard similarity of two texts' word shingles.

Each shingle is hashed once. The top bits of the hash choose a bin, and each bin keeps its least hash (Li, Owen and
Zhang, NIPS 2012). An empty bin copies the first filled one on a random probe sequence of its own (Shrivastava, ICML
2017). Only the lowest bits of each bin are stored (Li and König, WWW 2010). All of it is built-in functions within the
row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from trustgauge.functions.columns import (
    ColumnOrName,
    as_column,
    pushdown_barrier,
    generate_temp_column_names,
)
from trustgauge.llm.corpus import words

_DIRECT_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of `bins` values of `bits` each, over shingles of `width` words. Both are powers of two."""

    bins: int = 128
    bits: int = 4
    width: int = 5

    def __post_init__(self):
        is_packable = (
            self.bins.bit_count() == self.bits.bit_count() == 1
            and self.bins * self.bits >= 64
        )
        if not is_packable or self.bits > 32 or self.width < 1:
            raise ValueError(f"can't pack {self} into whole 64-bit words")

    def with_fingerprint(
        self, docs: DataFrame, text: str = "text", output: str = "fingerprint"
    ) -> DataFrame:
        """Set `output` to the fingerprint of the whole `text`, an array of longs. Nothing is shuffled.

        Words are compared as they are written. A text of fewer than `width` words is one shingle, so null, empty and
        blank texts all have one fingerprint. Each row is handled on its own and keeps its other columns.
        """
        names = generate_temp_column_names(
            docs, "words", "hashes", "minima", "sparse", "dense"
        )
        steps = [
            words,
            self._sorted_hashes,
            self._least_per_bin,
            self._spread_over_bins,
            self._densified,
        ]
        for name, source, step in zip(names, [text, *names], steps):
            docs = docs.withColumn(name, step(col(source)))
        return docs.withColumn(
            output, pushdown_barrier(self._packed(col(names[-1])))
        ).drop(*names)

    def likeness(self, one: ColumnOrName, other: ColumnOrName) -> Column:
        """The estimated Jaccard similarity, from 0 to 1: the share of equal bins, less those equal by chance."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = lit(int.from_bytes(lowest_bits.to_bytes(8), signed=True))

        def unequal_bins(left: Column, right: Column) -> Column:
            shifted = [
                shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            ]
            return bit_count(
                reduce(
                    lambda all_bits, more: all_bits.bitwiseOR(more), shifted
                ).bitwiseAND(mask)
            )

        unequal = aggregate(
            zip_with(one, other, unequal_bins), lit(0), lambda total, more: total + more
        )
        estimate = 1 - unequal / (self.bins * (1 - 0.5**self.bits))
        return when(
            as_column(one).isNotNull() & as_column(other).isNotNull(),
            greatest(estimate, lit(0.0)),
        )

    def _bin(self, hashed: Column) -> Column:
        """The bin of a hash. Bins ascend with the hashes."""
        return (
            shiftright(hashed, 65 - self.bins.bit_length()).cast("int") + self.bins // 2
        )

    def _sorted_hashes(self, all_words: Column) -> Column:
        def shingle(place: Column) -> Column:
            return xxhash64(
                *[
                    get(all_words, place + shift if shift else place)
                    for shift in range(self.width)
                ]
            )

        places = sequence(lit(0), greatest(size(all_words) - self.width, lit(0)))
        return sort_array(transform(places, shingle))

    def _least_per_bin(self, hashes: Column) -> Column:
        def opens_bin(hashed: Column, index: Column) -> Column:
            changed_bits = hashed.bitwiseXOR(get(hashes, index - 1))
            return ~shiftright(changed_bits, 65 - self.bins.bit_length()).eqNullSafe(0)

        return F.filter(hashes, opens_bin)

    def _spread_over_bins(self, minima: Column) -> Column:
        """The minima at the index of their bins, with null in the empty bins before them."""

        def after_gap(hashed: Column, index: Column) -> Column:
            gap = self._bin(hashed) - coalesce(
                self._bin(get(minima, index - 1)) + 1, lit(0)
            )
            return concat(array_repeat(lit(None).cast("long"), gap), array(hashed))

        return flatten(transform(minima, after_gap))

    def _densified(self, sparse: Column) -> Column:
        """After a few misses, the probe sequence goes on through all bins in a random order, so it always ends.

        Each value is hashed with its bin. Otherwise the copies of one value would all have the same low bits, and two
        short texts would often agree everywhere by chance.
        """

        def value(own: Column) -> Column:
            def in_turn(hashed: Column, other: Column) -> Column:
                return when(
                    hashed.isNotNull(),
                    struct(xxhash64(own, other), hashed.alias("hash")),
                )

            probes = [
                pmod(F.hash(own, lit(attempt)), self.bins)
                for attempt in range(_DIRECT_PROBES)
            ]
            first_of_all = array_min(transform(sparse, in_turn))["hash"]
            return xxhash64(
                coalesce(
                    *[get(sparse, probe) for probe in [own, *probes]], first_of_all
                ),
                own,
            )

        return transform(sequence(lit(0), lit(self.bins - 1)), value)

    def _packed(self, dense: Column) -> Column:
        per_word = 64 // self.bits

        def word(first: Column) -> Column:
            values = [
                get(dense, first + place).bitwiseAND((1 << self.bits) - 1)
                for place in range(per_word)
            ]
            return reduce(
                lambda packed, value: shiftleft(packed, self.bits).bitwiseOR(value),
                values,
            )

        return transform(sequence(lit(0), lit(self.bins - 1), lit(per_word)), word)


def to_hex(fingerprint: ColumnOrName) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
