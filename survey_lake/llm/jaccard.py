"""Bounds derived from a Jaccard similarity threshold, as Spark expressions using integer arithmetic."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold: two sets match if their intersection is at least ``share`` of their union.

    With all elements in one global order, an element's *suffix length* is the number of elements from it to the
    end of its set. The overlap of two sets is at most the suffix length of their first common element in either.
    """

    share: Fraction

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold by converting a decimal similarity to a fraction."""
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(Fraction(similarity).limit_denominator(1_000_000))

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets with the given sizes and overlap meet the threshold."""
        numerator, denominator = self.share.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size.cast("long") + other_size) * numerator
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap for any match. Elements with at least this suffix length form the set's prefix."""
        numerator, denominator = self.share.as_integer_ratio()
        return F.call_function(
            "div", size.cast("long") * numerator + denominator - 1, F.lit(denominator)
        ).cast("int")

    def reach(self, suffix_length: Column, size: Column) -> Column:
        """Return the maximum size of a matching set, given the suffix length of the first common element in this set."""
        numerator, denominator = self.share.as_integer_ratio()
        return (
            F.call_function(
                "div",
                suffix_length.cast("long") * (numerator + denominator),
                F.lit(numerator),
            )
            - size
        )

    @staticmethod
    def most_shared(
        hamming_distance: Column, size: Column, other_size: Column
    ) -> Column:
        """Return an upper bound on the overlap of two sets, given the Hamming distance between their signatures.

        Each element flips one bit of its set's signature, so each differing bit implies an element that is
        in only one of the sets (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
        """
        return F.shiftright(size + other_size - hamming_distance, 1)
