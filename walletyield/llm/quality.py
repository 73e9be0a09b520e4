"""Quality rules whose cutoffs carry a proven limit on false rejections.

A fixed base rule rejects very short and very repetitive texts.  Further rules
compare a rate (symbols per word, repeated lines, word length) with a cutoff
learned from labelled documents held out for this: per language, a cutoff is
safe when the exact binomial bound puts the share of good documents that it
rejects below ``FALSE_REJECTION``, split over the rules, at an error level
split over every language, rule and cutoff tried.  Of the safe cutoffs, the
one that tells good from bad best is used, and none where no cutoff is safe
or helps.  Few labels therefore mean fewer rules, not riskier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from walletyield.llm.statistics import rate_is_below
from walletyield.sinks.parquet import stage

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: For each rule, the rate it looks at and the cutoffs tried. A document whose rate is above the cutoff is rejected.
RULES = {
    "symbols_per_word": (0.1, 0.2, 0.3, 0.5, 1.0),
    "repeated_line_share": (0.4, 0.5, 0.6, 0.8),
    "characters_per_word": (8.0, 10.0, 12.0, 16.0),
}
FALSE_REJECTION = 0.02
ERROR = 0.05
#: A cutoff must reject this many bad documents for each good one.
BAD_PER_GOOD = 20

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def count_text(text: bytes) -> tuple[int, int, int, int, int, int]:
    """The counts named in ``COUNTS`` for one UTF-8 text; words are what stands between ASCII white space."""
    words = text.split()
    if not words:
        return 0, 0, int(_IS_SYMBOL[np.frombuffer(text, np.uint8)].sum()), 0, 0, 0
    joined = np.frombuffer(b"".join(words), np.uint8)
    characters = len(joined) - int(np.count_nonzero((joined & 0xC0) == 0x80))
    lines = [x for x in text.split(b"\n") if x.split(None, 1)]
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    repeated = 0
    if len(words) > 3:
        _, pairs = np.unique(ids[:-2] * len(numbers) + ids[1:-1], return_inverse=True)
        _, window, times = np.unique(pairs * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        again = np.pad(times[window] > 1, 2)
        repeated = int((again[2:] | again[1:-1] | again[:-2]).sum())
    return len(words), characters, int(_IS_SYMBOL[joined].sum()), len(lines), len(lines) - len(set(lines)), repeated


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A struct of the counts named in ``COUNTS``; a null text counts as empty."""
    for texts in batches:
        rows = np.array([count_text(x.as_py() or b"") for x in texts], np.int64).reshape(-1, len(COUNTS))
        yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], list(COUNTS))


def _rate(rule: str, n: Column) -> Column:
    """The rate that ``rule`` looks at; 0 for a text without words."""
    above, below = {
        "symbols_per_word": (n["n_symbols"], n["n_words"]),
        "repeated_line_share": (n["n_dup_lines"], n["n_lines"]),
        "characters_per_word": (n["word_chars"], n["n_words"]),
    }[rule]
    return F.when(below > 0, above / below).otherwise(0.0)


def _stratum(lang: Column) -> Column:
    """Every language has cutoffs of its own; documents without one share a stratum."""
    return F.coalesce(lang, F.lit(""))


def base_failed(n: Column) -> Column:
    """The base rule: too few words, or too many of them in word triples that the text repeats."""
    return (n["n_words"] < LEAST_WORDS) | (100 * n["n_repeat_words"] > MOST_REPEATED_PERCENT * n["n_words"])


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``quality_check`` of the counts in ``COUNTS``; one of that name is replaced."""
    return docs.withColumn("quality_check", text_counts(F.coalesce("text", F.lit("")).cast("binary")))


def learn_cutoffs(counted: DataFrame, labels: DataFrame) -> dict[tuple[str, str], float]:
    """The cutoff for each (language, rule) that has a safe and useful one.

    ``counted`` is a stored table of doc_id, lang, text_key and quality_check; ``labels`` has doc_id and quality (1 good,
    0 bad, null unlabelled).  Every labelled text that passes the base rule counts once, as the bound holds for independent
    trials only: copies and repeated labels add nothing, and one good label makes a text good.  Languages without labels
    get no cutoffs.  One row per language comes back, whatever the input's size.
    """
    n = F.col("quality_check")
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = counted.where(~base_failed(n)).join(known, "doc_id")
    held_out = labelled.groupBy(_stratum(F.col("lang")).alias("stratum"), "text_key").agg(F.max("good").alias("good"), F.first(n).alias("quality_check"))
    tries = [(rule, cutoff) for rule, cutoffs in RULES.items() for cutoff in cutoffs]
    hits = [
        F.count_if((F.col("good") == good) & (_rate(rule, n) > cutoff)).alias(f"{'good' if good else 'bad'}_{k}")
        for k, (rule, cutoff) in enumerate(tries) for good in (True, False)
    ]
    strata, chosen = held_out.groupBy("stratum").agg(F.count_if("good").alias("n_good"), *hits).collect(), {}
    error = ERROR / (len(tries) * max(1, len(strata)))
    for row in strata:
        good, bad = (np.array([row[f"{x}_{k}"] for k in range(len(tries))]) for x in ("good", "bad"))
        safe = rate_is_below(good, row["n_good"], FALSE_REJECTION / len(RULES), error)
        gain = bad - BAD_PER_GOOD * good
        for rule in RULES:
            options = [(gain[k], cutoff) for k, (name, cutoff) in enumerate(tries) if name == rule and safe[k] and gain[k] > 0]
            if options:
                chosen[row["stratum"], rule] = max(options)[1]
    return chosen


def with_verdicts(counted: DataFrame, cutoffs: dict[tuple[str, str], float]) -> DataFrame:
    """Add base_failed and kept to the struct ``quality_check`` of ``counted``, which has lang too."""
    n, rejected = F.col("quality_check"), F.lit(False)
    for (stratum, rule), cutoff in cutoffs.items():
        rejected = rejected | ((_stratum(F.col("lang")) == stratum) & (_rate(rule, n) > cutoff))
    checked = counted.withColumn("quality_check", n.withField("base_failed", base_failed(n)))
    return checked.withColumn("quality_check", n.withField("kept", ~n["base_failed"] & ~rejected))


def document_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, text_key and quality_check of every document of ``docs``, stored, so that texts are counted once."""
    counted = with_counts(docs).select("doc_id", "lang", F.xxhash64("text").alias("text_key"), "quality_check")
    return stage(docs.sparkSession, counted, "text-counts")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``quality_check``: the counts of ``COUNTS``, base_failed and kept.

    Works on every row and whole text; a null text counts as empty, and so fails the base rule.  Repeated rows get
    equal verdicts.  A column of that name in ``docs`` is replaced; others stay as they are.
    """
    return with_verdicts(with_counts(docs), learn_cutoffs(document_counts(docs), labels))
