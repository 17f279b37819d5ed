"""Short document fingerprints whose likeness estimates how many shingles two texts share.

One-permutation MinHash: every five-word shingle is hashed once and falls into
one of 128 bins, and each bin keeps its lowest hash. An empty bin borrows from
the filled bin that a fixed random order of its own names first (optimal
densification), which is the same bin for texts that fill the same bins. Of
each bin only the low eight bits are stored; the share of bins in which two
fingerprints agree is corrected for agreement by chance.

Everything here is column expressions, so fingerprints are taken where the
texts are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
VALUE_BITS = 8
_PER_LONG = 64 // VALUE_BITS

WORD = r"[^\x20\x09-\x0D]+"


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def with_fingerprint(df: DataFrame, text: str = "text", column: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of each whole text: 16 longs that hold eight bins each.

    A text of fewer than five words counts as one shingle, as does a text
    without words, so that null, empty and blank texts are alike. An input
    column of the same name is replaced.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c != column]
    low = F.lit((1 << VALUE_BITS) - 1).cast("long")
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    hashed = df.select(*kept, F.transform(words, lambda w: F.xxhash64(w)).alias("_words"))
    shingles = F.when(F.size("_words") < SHINGLE_WORDS, F.array(F.xxhash64("_words"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size("_words") - SHINGLE_WORDS),
                    lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(SHINGLE_WORDS)))))
    ordered = hashed.select(*kept, F.sort_array(shingles).alias("_ordered"))
    least = ordered.select(*kept, F.filter("_ordered", lambda x, i: (i == 0) | (
        _bin(x) != _bin(F.get("_ordered", i - 1)))).alias("_least"))
    filled = least.select(*kept, "_least", F.transform("_least", _bin).alias("_filled"))

    def value(number: Column) -> Column:
        own = F.get("_least", (F.array_position("_filled", number) - 1).cast("int"))
        borrowed = F.array_min(F.transform("_least", lambda x: F.xxhash64(number, _bin(x)).bitwiseAND(F.bitwise_not(low))
                                           .bitwiseOR(x.bitwiseAND(low))))
        return F.when(F.array_contains("_filled", number), own).otherwise(borrowed).bitwiseAND(low)

    bins = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), value)
    valued = filled.select(*kept, bins.alias("_bins"))

    def packed(i: Column) -> Column:
        out = F.get("_bins", i * _PER_LONG)
        for k in range(1, _PER_LONG):
            out = F.shiftleft(out, VALUE_BITS).bitwiseOR(F.get("_bins", i * _PER_LONG + k))
        return out

    return valued.select(*kept, F.transform(F.sequence(F.lit(0), F.lit(BINS // _PER_LONG - 1)), packed).alias(column))


def fingerprint_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, two for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(one: str, other: str) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints, 0 to 1."""
    ones = F.lit(0x0101010101010101)

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for shift in (4, 2, 1):
            kept = F.lit(sum(((1 << shift) - 1) << 8 * i for i in range(8)))
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift)).bitwiseAND(kept)
        return F.bit_count(bits.bitwiseAND(ones))

    unlike = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda a, b: a + b)
    by_chance = 2.0**-VALUE_BITS
    return F.greatest(F.lit(0.0), (1 - unlike / BINS - by_chance) / (1 - by_chance))
