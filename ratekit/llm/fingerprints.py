"""I-Match fingerprints: hashes of a document's mid-frequency terms, robust to edits.

Terms that occur in a chosen band of document frequencies form the lexicon;
very common ones say nothing and very rare ones are typos and names. A
document's distinct lexicon terms are sorted, and several randomised sub-lexicons
each hash the terms they hold. An edit changes only the hashes whose terms it
touches.

Terms are hashed to 2**TERM_BITS numbers, so the lexicon is a bitmap of fixed size
that goes into the expressions as a constant. No term table is ever joined.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM_BITS = 20
# The lexicon: terms in between 1 in 1,000 and 1 in 10 documents (inverse document frequency 2.3 to 6.9).
LEAST_SHARE, GREATEST_SHARE = 0.001, 0.1
LEXICONS = 32
_LONG = 64


def term_numbers(text: str | Column) -> Column:
    """Distinct hashed terms of a text: runs of letters and digits, in lower case."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1)
    hashed = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.shiftrightunsigned(F.xxhash64(w), 64 - TERM_BITS))
    return F.array_distinct(hashed)


def lexicon(docs: DataFrame, text: str = "text") -> list[int]:
    """Bitmap of the terms in the band, as 64-bit numbers; counted over all documents."""
    total = docs.count()
    term = docs.select(F.explode(term_numbers(text)).alias("term"))
    band = F.col("n").between(LEAST_SHARE * total, GREATEST_SHARE * total)
    bit = F.expr(f"shiftleft(1L, CAST(term % {_LONG} AS INT))")
    words = (
        term.groupBy("term")
        .agg(F.count("*").alias("n"))
        .where(band)
        .groupBy(F.floor(F.col("term") / _LONG).cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .collect()  # at most 2**TERM_BITS / 64 rows
    )
    bitmap = [0] * ((1 << TERM_BITS) // _LONG)
    for row in words:
        bitmap[row["word"]] = row["bits"]
    return bitmap


def fingerprint(terms: str, bitmap: list[int]) -> Column:
    """Fingerprint of a column of term numbers: ``level:hash,...;level:hash,...``.

    Sub-lexicon k holds the terms that a hash deals to it. The level, from the
    number of terms, sets how many sub-lexicons there would be, of which the
    first LEXICONS count; each then has about one of the document's terms. The
    next level follows, so that versions of somewhat different length share one.
    A sub-lexicon without terms has an empty hash. A text without lexicon terms
    uses all its terms, and one without terms has only empty hashes.
    """
    known = F.from_json(F.lit(json.dumps(bitmap)), "array<bigint>")
    held = F.filter(
        terms, lambda t: F.getbit(F.get(known, (t / _LONG).cast("int")), (t % _LONG).cast("int")) == 1
    )
    kept = lambda found: F.array_sort(F.when(F.size(found) > 0, found).otherwise(F.col(terms)))
    level = lambda found: F.greatest(F.lit(0), F.floor(F.log2((F.size(found) + 1) / F.lit(LEXICONS)))).cast("int")

    def hashes(found: Column, at: Column) -> Column:
        lexicons = F.lit(LEXICONS) * F.pow(F.lit(2.0), at).cast("bigint")
        dealt = F.transform(found, lambda t: F.struct(F.pmod(F.xxhash64(t, F.lit(7)), lexicons).alias("k"), t.alias("t")))
        few = F.filter(dealt, lambda d: d["k"] < LEXICONS)
        short = lambda own: F.substring(F.lpad(F.hex(F.xxhash64(own)), 16, "0"), 1, 8)
        one = lambda own: F.when(F.size(own) > 0, short(own)).otherwise("")
        every = lambda there: F.transform(
            F.sequence(F.lit(0), F.lit(LEXICONS - 1)), lambda k: _let(F.filter(there, lambda d: d["k"] == k), one)
        )
        return F.concat(at.cast("string"), F.lit(":"), _let(few, lambda there: F.array_join(every(there), ",")))

    both = lambda found: _let(
        level(found), lambda at: F.concat(hashes(found, at), F.lit(";"), hashes(found, at + 1))
    )
    return _let(held, lambda found: _let(kept(found), both))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def likeness(a: str, b: str) -> Column:
    """Estimated share of common terms of two fingerprints, 0 to 1.

    Equal fingerprints give 1. The chance that a sub-lexicon has none of the terms
    in which two texts differ, against the chance that it has none of their terms
    at all, gives the share. Fingerprints without a common level come from texts
    of very different length and give 0.
    """
    level = lambda c: F.substring_index(c, ":", 1).cast("int")
    part = lambda c, n: F.split(F.substring_index(F.get(F.split(c, ";", -1), n), ":", -1), ",", -1)
    shift = level(b) - level(a)
    pairs = F.arrays_zip(
        part(a, F.greatest(shift, F.lit(0))).alias("a"), part(b, F.greatest(-shift, F.lit(0))).alias("b")
    )
    equal = lambda zipped: F.size(F.filter(zipped, lambda p: p["a"] == p["b"]))
    empty = lambda zipped: F.size(F.filter(zipped, lambda p: (p["a"] == "") & (p["b"] == "")))
    chance = lambda n: F.log((n + 0.5) / (LEXICONS + 0.5))
    share = lambda zipped: F.when(equal(zipped) == empty(zipped), 0.0).otherwise(
        F.greatest(F.lit(0.0), 1 - chance(equal(zipped)) / chance(empty(zipped)))
    )
    return F.when(F.col(a) == F.col(b), 1.0).when(F.abs(shift) > 1, 0.0).otherwise(_let(pairs, share))
