"""Document fingerprints as a homomorphic hash of paragraphs, using only column expressions.

Each paragraph is hashed to a vector of LANES integers, and a fingerprint is the sum of these vectors
modulo 2**32. It therefore depends on paragraph frequency but not order. A paragraph can be inserted
or deleted by adding or subtracting its vector, without reading the rest of the document.

Vector elements are signed 16-bit integers, so sums do not wrap around until a paragraph repeats
65,536 times, and the angle between two fingerprints reflects the overlap between their documents.
The hash resists accidental collisions but is not secure against adversarial input.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.text import null_to_empty

LANES = 128
LANE_BITS = 32
VALUE_BITS = 16


def split_paragraphs(text: Column | str) -> Column:
    """Split text into non-empty lines. Null text yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), "\n"), "")


def fingerprint(text: Column | str) -> Column:
    """Compute a text's fingerprint as LANES signed integers, all 0 if it has no paragraphs."""
    return add_paragraphs(F.array_repeat(F.lit(0), LANES), split_paragraphs(text))


def add_paragraphs(lanes: Column, new_paragraphs: Column) -> Column:
    """Add an array of paragraphs to a fingerprint, ignoring nulls."""
    return _apply_paragraphs(lanes, new_paragraphs, operator.add)


def remove_paragraphs(lanes: Column, old_paragraphs: Column) -> Column:
    """Subtract an array of paragraphs from a fingerprint, ignoring nulls."""
    return _apply_paragraphs(lanes, old_paragraphs, operator.sub)


def update_fingerprint(
    lanes: Column, old_text: Column | str, new_text: Column | str
) -> Column:
    """Update a fingerprint incrementally, hashing only paragraphs that changed or moved."""

    def diff_paragraphs(text: Column | str, other_text: Column | str) -> Column:
        return F.zip_with(
            split_paragraphs(text),
            split_paragraphs(other_text),
            lambda a, b: F.when(~a.eqNullSafe(b), a),
        )

    return add_paragraphs(
        remove_paragraphs(lanes, diff_paragraphs(old_text, new_text)),
        diff_paragraphs(new_text, old_text),
    )


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of two documents' combined paragraphs."""
    return F.zip_with(left, right, lambda a, b: _signed_mod(a.cast("long") + b))


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs shared by two documents, from 0 to 1.

    This is the Tanimoto coefficient of the fingerprints. It is exactly 1 if they are equal, and
    otherwise has an error of about 0.06. Each paragraph is weighted by the square of its frequency.
    """

    def sum_over_lanes(term_fn: Callable) -> Column:
        terms = F.zip_with(
            left, right, lambda a, b: term_fn(a.cast("double"), b.cast("double"))
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, value: acc + value)

    similarity = F.try_divide(
        sum_over_lanes(lambda a, b: a * b),
        sum_over_lanes(lambda a, b: a * a + b * b - a * b),
    )
    return F.greatest(F.coalesce(similarity, F.when(left == right, 1.0)), F.lit(0.0))


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as eight lowercase hexadecimal digits per lane."""
    digits = LANE_BITS // 4
    hex_lanes = F.transform(
        lanes, lambda lane: F.right(F.hex(lane + 2**40), F.lit(digits))
    )
    return F.lower(F.array_join(hex_lanes, ""))


def with_fingerprint(
    documents: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint column without a shuffle. Duplicate rows are kept and get the same value."""
    return documents.withColumn(output_col, fingerprint(text_col))


def _apply_paragraphs(lanes: Column, paragraphs: Column, op: Callable) -> Column:
    non_null_paragraphs = F.array_compact(F.coalesce(paragraphs, F.array()))
    digests = F.transform(non_null_paragraphs, lambda text: F.unhex(F.sha2(text, 256)))

    def apply_digest(acc: Column, digest: Column) -> Column:
        def update_lane(lane_sum: Column, lane_index: Column) -> Column:
            return op(
                lane_sum, F.shiftright(F.xxhash64(lane_index, digest), 64 - VALUE_BITS)
            )

        return F.transform(acc, update_lane)

    return F.transform(
        F.aggregate(digests, lanes.cast("array<bigint>"), apply_digest), _signed_mod
    )


def _signed_mod(value: Column) -> Column:
    """Reduce a value modulo 2**LANE_BITS to the signed remainder closest to zero."""
    return F.shiftright(F.shiftleft(value, 64 - LANE_BITS), 64 - LANE_BITS).cast("int")
