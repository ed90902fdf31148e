"""Document fingerprints by winnowing, as DataFrame expressions.

Every character ends a gram: itself and the ``GRAM - 1`` characters before it, with padding
ahead of the text. Of every ``WINDOW`` neighbouring grams the one with the smallest hash is
kept, the rightmost on ties, with the position of its last character. Two texts that share a
run of at least ``GRAM + WINDOW - 1`` characters therefore share a kept hash.

So few hashes say little about a short text. A text of n characters also keeps its lowest
hashes, a share of ``DENSE / n`` of all: every hash of a short text, about ``DENSE`` of a
longer one, and hardly any but the window minima of a very long one. The share falls evenly
with length, so a small edit changes a fingerprint little at any length.

Characters are code points, so texts written without blanks are treated like others. Runs
of white space count as one blank, and none at the ends. Null, empty and blank texts have an
empty fingerprint. Very long texts are read whole, and repeated texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 12
WINDOW = 16
DENSE = 128
#: A kept entry holds the hash in its upper 31 bits and LAST - place in its lower 32, so that
#: the least entry has the smallest hash and, among equals, the last place. Places count bytes
#: from 1, four to a character.
LAST = (1 << 32) - 1
#: Entries are also taken in blocks, half as long as a window.
BLOCK_BITS = 3
BLOCK = 1 << BLOCK_BITS


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it, possibly many times, in ``body``."""
    return F.transform(F.array(value), body)[0]


def lowest_share(size: Column, dense: int) -> Column:
    """The entry below which all are kept of ``size`` entries, more than ``dense``."""
    return F.shiftleft(F.floor(F.lit(dense * float(1 << 31)) / size).cast("long"), 32)


def lowest(every: Column, limit: Column) -> Column:
    """The entries below ``limit`` and the least entry of every window, in order of position.

    A window has at least one whole block in it, so its least entry is no higher than the
    least of its own block or of one beside it. Only the few entries as low as that are
    compared with each other.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.size(every) - 1, F.lit(BLOCK)),
                         lambda i: F.least(*[F.get(every, i + k) for k in range(BLOCK)]))
    bounds = let(blocks, lambda least: F.transform(
        least, lambda own, b: F.greatest(limit, own, F.get(least, b - 1), F.get(least, b + 1))))
    low = let(bounds, lambda bound: F.filter(every, lambda x, i: x <= F.get(bound, F.shiftright(i, BLOCK_BITS))))

    def next_lower(low: Column, x: Column, i: Column, step: int, end: Column) -> Column:
        return F.coalesce(*[F.when(F.get(low, i + k * step) < x, F.get(low, i + k * step))
                            for k in range(1, WINDOW)], end)

    def is_least(low: Column, x: Column, i: Column) -> Column:
        # A window fits between the lower entries on both sides, or the ends of the text.
        before = next_lower(low, x, i, -1, F.lit(LAST + 3))
        after = next_lower(low, x, i, 1, F.lit(LAST - 1) - 4 * F.size(every))
        return (before - after).bitwiseAND(F.lit(LAST)) > 4 * WINDOW

    return let(low, lambda low: F.filter(low, lambda x, i: (x < limit) | is_least(low, x, i)))


def winnow(text: Column, gram: int = GRAM, dense: int = DENSE) -> Column:
    """The kept entries (array of long) of a text, in order of position."""
    def entries(points: Column) -> Column:
        # Four bytes a character: a gram is cut out without a search for its start.
        # The lower bits are all set before the place is taken off them.
        padded = F.concat(F.lit(bytes(4 * (gram - 1))), points)
        return let(padded, lambda p: F.transform(
            F.sequence(F.lit(1), F.length(points), F.lit(4)),
            lambda at: F.shiftrightunsigned(F.xxhash64(F.substring(p, at, F.lit(4 * gram))), 1)
            .bitwiseOR(F.lit(LAST)) - at))

    # Single blanks, by far the most, are left alone.
    points = F.encode(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s{2,}|[^\S ]", " ")), "UTF-32")
    return let(points, lambda p: F.when(F.length(p) == 0, F.array().cast("array<bigint>")).otherwise(
        let(entries(p), lambda every: F.when(F.size(every) <= max(dense, WINDOW), every).otherwise(
            let(lowest_share(F.size(every), dense), lambda limit: lowest(every, limit))))))


def positions_and_hashes(kept: Column) -> Column:
    """The fingerprint as text: position:hash pairs, the hash in hexadecimal."""
    return F.array_join(F.transform(kept, lambda x: F.concat_ws(
        ":", F.shiftright(F.lit(LAST) - x.bitwiseAND(F.lit(LAST)), 2), F.hex(F.shiftright(x, 32)))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Shared part of the distinct hashes of two fingerprints (0 to 1); two empty ones are alike."""
    def hashes(kept: Column) -> Column:
        return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, 32)))

    return let(F.struct(hashes(one).alias("a"), hashes(other).alias("b")), lambda s: let(
        F.size(F.array_intersect(s["a"], s["b"])),
        lambda both: F.when(F.size(s["a"]) + F.size(s["b"]) == 0, F.lit(1.0)).otherwise(
            both / (F.size(s["a"]) + F.size(s["b"]) - both))))
