"""Find secrets in text: known formats, and strings that pass tests of randomness.

Known formats are regular expressions. Other candidates are long strings of
letters and digits. For each, the encoding is inferred and three statistics are
compared with what written text of that encoding gives: the chi-squared
statistic of uniform symbols, runs of one character class, and the correlation of
successive symbols. Their combined p-value (written text as the null hypothesis)
is weighted by length, since short strings tell less, and the Benjamini-Hochberg
rule over all candidates of the corpus bounds the share of false discoveries.

All of it is column expressions; only candidates, not texts, are kept between steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.operators.storage import stored

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind: (pattern, fewest characters of the value). Runs of one class match whole, so a bound in the pattern is exact.
KINDS = {
    "assign": (ASSIGNMENT, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
# Stands for a character of a known secret while other strings are sought. Unicode assigns it to no character.
_MASK = "\uffff"
_SYMBOL = f"[A-Za-z0-9+/_={_MASK}-]"
CANDIDATE = rf"(?<!{_SYMBOL})(?={_SYMBOL}*[0-9])(?={_SYMBOL}*[A-Za-z]){_SYMBOL}{{20,}}"
FALSE_DISCOVERIES = 0.01

# Encoding: (pattern, alphabet, chance that two symbols of written text agree).
ENCODINGS = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.12),
    (r"^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567", 0.07),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.06),
)
# Written text and identifiers change between lower case, upper case and digits
# about once in eight characters, and successive symbols correlate.
_CLASS_CHANGE = 0.12
_SERIAL = 0.3

# Matches whose positions are summed up together.
_BLOCK = 128
SPAN = "array<struct<start:int,end:int,kind:int,value:string>>"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _parts(text: Column, pattern: str) -> Column:
    """The matches of a pattern, each with the gap before it."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.filter(pairs, lambda p: p["match"].isNotNull())


def match_spans(text: Column, pattern: str, kind: int) -> Column:
    """Matches of a pattern with their positions in code points.

    The parts between matches and the matches themselves alternate, so their
    lengths add up to positions: first within blocks, then from block to block. The
    time a text takes thus stays in proportion to its matches.
    """

    def after(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def moved(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["kind"].alias("kind"), span["value"].alias("value"))

    def joined(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda all, b: F.concat(all, F.array(F.element_at(all, -1) + b["at"])))
        shift = lambda starts: F.flatten(F.transform(blocks, lambda b, i: F.transform(b["spans"], lambda s: moved(s, F.get(starts, i)))))
        return _let(starts, shift)

    def place(found: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
        numbers = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / _BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda b: F.aggregate(F.slice(found, b * _BLOCK + 1, F.lit(_BLOCK)), begin, after))
        return _let(blocks, joined)

    return F.when(text.rlike(pattern), _let(_parts(text, pattern), place)).otherwise(F.array().cast(SPAN))


def masked(text: Column, pattern: str) -> Column:
    """The text with each character of a match replaced by _MASK."""
    return _let(text, lambda t: _masked(t, pattern))


def _masked(text: Column, pattern: str) -> Column:
    def fill(found: Column) -> Column:
        hidden = F.array_join(F.transform(found, lambda p: F.concat(p["gap"], F.repeat(F.lit(_MASK), F.length(p["match"])))), "")
        return F.concat(hidden, F.element_at(F.split(text, pattern, -1), -1))

    return F.when(text.rlike(pattern), _let(_parts(text, pattern), fill)).otherwise(text)


def randomness(value: Column) -> Column:
    """p-value of a string under the hypothesis that it is written text."""
    encodings = [
        (value.rlike(pattern), F.struct(F.lit(alphabet).alias("alphabet"), F.lit(rate).alias("rate")))
        for pattern, alphabet, rate in ENCODINGS
    ]
    encoding = F.when(*encodings[0]).when(*encodings[1]).otherwise(encodings[2][1])
    chars = F.filter(F.split(F.regexp_replace(value, "=+$", ""), "", -1), lambda c: c != "")

    def battery(e: Column, symbols: Column) -> Column:
        n, k = F.size(symbols).cast("double"), F.length(e["alphabet"])
        fold = lambda c: F.when(k < 64, F.lower(c)).otherwise(F.translate(c, "-_", "+/"))
        number = lambda c: F.instr(e["alphabet"], fold(c)).cast("double")
        squares = F.aggregate(
            F.transform(F.array_distinct(symbols), lambda c: F.pow(F.size(F.filter(symbols, lambda x: x == c)), F.lit(2.0))),
            F.lit(0.0),
            lambda total, x: total + x,
        )
        chi_squared = k * squares / n - n
        text_chi_squared = k * (1 + (n - 1) * e["rate"]) - n
        spread = 2 * k / n * F.sqrt(n * (n - 1) / 2 * e["rate"] * (1 - e["rate"]))
        kind = lambda c: F.when(c.rlike("[0-9]"), 0).when(c.rlike("[a-z]"), 1).when(c.rlike("[A-Z]"), 2).otherwise(3)
        steps = F.slice(F.transform(symbols, lambda c, i: F.struct(c.alias("a"), F.get(symbols, i + 1).alias("b"))), 1, F.size(symbols) - 1)
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
        changes = total(F.transform(steps, lambda s: (kind(s["a"]) != kind(s["b"])).cast("double")))
        runs = (changes - (n - 1) * _CLASS_CHANGE) / F.sqrt((n - 1) * _CLASS_CHANGE * (1 - _CLASS_CHANGE))

        def correlation(mean: Column) -> Column:
            shared = total(F.transform(steps, lambda s: (number(s["a"]) - mean) * (number(s["b"]) - mean)))
            own = total(F.transform(symbols, lambda c: F.pow(number(c) - mean, F.lit(2.0))))
            return F.when(own > 0, shared / own).otherwise(1.0)

        serial = (_SERIAL - _let(total(F.transform(symbols, number)) / n, correlation)) * F.sqrt(n)
        z = ((text_chi_squared - chi_squared) / spread + runs + serial) / F.sqrt(F.lit(3.0))
        # Logistic approximation of the normal distribution's upper tail.
        return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))

    return _let(encoding, lambda e: _let(chars, lambda symbols: battery(e, symbols)))


def discovery_threshold(p_values: DataFrame, rate: float = FALSE_DISCOVERIES) -> float:
    """Benjamini-Hochberg threshold for a column ``p``, from a histogram of its magnitudes."""
    step = F.least(F.lit(3000), F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-300)))))
    ranked = (
        p_values.groupBy(step.alias("step"))
        .agg(F.count("*").alias("n"), F.max("p").alias("p"))
        .withColumn("rank", F.sum("n").over(Window.partitionBy().orderBy(F.desc("step"))))
        .withColumn("all", F.sum("n").over(Window.partitionBy()))
    )
    return ranked.where(F.col("p") <= rate * F.col("rank") / F.col("all")).agg(F.max("p")).first()[0] or 0.0


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets of each document: (doc_id, known, random), arrays of spans by start.

    ``docs`` has doc_id and text; a null or empty text has no spans. ``known``
    holds the known formats, which may overlap each other; ``random`` holds further
    strings found by their randomness, apart from the known ones. Equal strings
    count once per occurrence. One row per row of ``docs``, in any order.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # A string that touches a known secret holds a masked character, which marks it as part of that secret.
    rest = masked(F.col("text"), ASSIGNMENT.removesuffix("+)") + f"{{{KINDS['assign'][1]},}})")
    for kind in ("access", "hex"):
        rest = masked(rest, KINDS[kind][0])
    found = {kind: match_spans(F.col("text"), pattern, n) for n, (kind, (pattern, _)) in enumerate(KINDS.items())}
    found["candidates"] = _let(rest, lambda text: match_spans(text, CANDIDATE, len(KINDS)))
    long_enough = F.filter(
        "assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 1)) >= KINDS["assign"][1]
    )
    known = F.array_sort(F.concat(long_enough, "access", "hex"))
    apart = lambda s: ~s["value"].contains(_MASK)
    scored = lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"),
        randomness(s["value"]).alias("p"),
    )
    table = stored(
        texts.select("doc_id", *(column.alias(name) for name, column in found.items()))
        .select("doc_id", "candidates", known.alias("known"))
        .select("doc_id", "known", F.transform(F.filter("candidates", apart), scored).alias("candidates")),
        "secret-candidates",
    )
    size = lambda s: s["end"] - s["start"]
    each = table.select(F.explode("candidates").alias("s")).select(F.col("s.p").alias("p"), size(F.col("s")).alias("length"))
    mean_length = each.agg(F.avg("length")).first()[0] or 1.0
    threshold = discovery_threshold(each.select((F.col("p") * mean_length / F.col("length")).alias("p")), rate)
    chosen = F.filter("candidates", lambda s: s["p"] * mean_length / size(s) <= threshold)
    return table.select("doc_id", "known", F.transform(chosen, lambda s: s.dropFields("p")).alias("random"))
