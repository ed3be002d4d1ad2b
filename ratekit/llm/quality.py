"""Rule-based quality filter: a table of thresholds compiled into column expressions.

All measures are Spark expressions over one text, so a document never leaves
the JVM and no row is shuffled. Each measure is linear in the text's length,
except for one sort of word-window hashes in texts that repeat a window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "it", "for", "was", "on", "a",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "qui", "dans", "pour", "en",
    "der", "die", "das", "und", "ist", "ein", "eine", "den", "dem", "von", "mit", "zu", "auf", "für",
    "el", "los", "las", "y", "es", "por", "con", "del", "se", "su", "una",
)


@dataclass(frozen=True)
class Rule:
    """Keep a document while ``low <= measure <= high``; a missing bound is open.

    With ``languages``, texts in any other language are not judged.
    """

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    languages: tuple[str, ...] = ()


# Ratios follow published web-corpus filters, with room for tables and lists.
DEFAULT_RULES = (
    Rule("length", "n_words", low=50),
    Rule("word_length", "word_chars / n_words", low=2, high=15),
    Rule("symbols", "n_symbols / n_words", high=0.5),
    Rule("stop_words", "n_stop_words / n_words", low=0.02, languages=STOP_WORD_LANGUAGES),
    Rule("repeated_lines", "n_dup_lines / n_lines", high=0.3),
    Rule("repeated_windows", "n_repeat_words / n_words", high=0.5),
)


def measure_text(df: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add the measures of ``text`` as long columns named ``prefix`` + measure.

    A null text has no words and no lines; every measure is then 0. A line is
    a part between newlines that has a word. Columns of the same names are
    replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words, windows, ordered, places = (f"{prefix}__{n}" for n in ("words", "windows", "ordered", "places"))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    step = df.withColumns({words: F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), f"{prefix}__lines": lines})
    n_words = F.size(words)
    step = step.withColumn(
        windows,
        F.when(
            n_words >= 3,
            F.transform(
                F.sequence(F.lit(0), n_words - 3),
                lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Windows in hash order: equal ones are neighbours. Texts that repeat none skip the sort.
    step = step.withColumn(
        ordered,
        F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    step = step.withColumn(
        places,
        F.sort_array(
            F.transform(
                F.filter(
                    ordered,
                    lambda w, j: (w["h"] == F.get(ordered, j + 1)["h"]).eqNullSafe(True)
                    | (F.when(j > 0, F.get(ordered, j - 1)["h"]) == w["h"]).eqNullSafe(True),
                ),
                lambda w: w["i"],
            )
        ),
    )
    # A repeated window covers three words, or as many as lie before the next one.
    covered = F.aggregate(
        F.transform(places, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(places, j + 1) - p, F.lit(3)))),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    measures = {
        "n_words": n_words,
        "word_chars": F.length(F.translate(whole, WHITE_SPACE, "")),
        "n_symbols": F.length(whole) - F.length(F.translate(whole, SYMBOLS, "")),
        "n_lines": F.size(f"{prefix}__lines"),
        "n_dup_lines": F.size(f"{prefix}__lines") - F.size(F.array_distinct(f"{prefix}__lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
    }
    return step.withColumns({prefix + k: v.cast("bigint") for k, v in measures.items()}).drop(
        words, windows, ordered, places, f"{prefix}__lines"
    )


def _in_languages(languages: tuple[str, ...], text: str, lang: str) -> Column:
    """Whether a text may be in one of ``languages``, all written in Latin letters.

    Without a label, it may be unless most of its characters are letters of another script.
    """
    labelled = F.lower(F.regexp_extract(lang, "^[A-Za-z]*", 0)).isin(*languages)
    others = F.length(F.regexp_replace(text, r"[\p{IsLatin}\P{L}]+", ""))
    return F.when(F.col(lang).isNotNull(), labelled).otherwise(F.coalesce(2 * others <= F.length(F.translate(text, WHITE_SPACE, "")), F.lit(True)))


def failed_rules(rules: tuple[Rule, ...] = DEFAULT_RULES, text: str = "text", lang: str = "lang") -> Column:
    """Names of the rules that a measured row breaks, as one array expression.

    A ratio over nothing (no words, no lines) breaks no rule by itself.
    """

    def broken(rule: Rule) -> Column:
        value = F.expr(" / ".join(f"nullif({part.strip()}, 0)" if i else part for i, part in enumerate(rule.measure.split("/"))))
        tests = [value < rule.low] if rule.low is not None else []
        tests += [value > rule.high] if rule.high is not None else []
        test = tests[0] if len(tests) == 1 else tests[0] | tests[1]
        if rule.languages:
            test = test & _in_languages(rule.languages, text, lang)
        return F.when(test, F.lit(rule.name))

    return F.filter(F.array(*map(broken, rules)), lambda name: name.isNotNull())
