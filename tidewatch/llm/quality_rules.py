"""Quality rules as a short-circuit cascade of column expressions.

Every rule names what makes a text bad. A document is kept when no rule
rejects it, so the order of the rules doesn't change the outcome, only the work:
rules are timed on a sample and those that reject most per second come first.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.staging import documents, filled, staged

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: About as many rows are timed to put the rules in order.
SAMPLE_ROWS = 1000

#: How often each rule is timed.
TIMED_RUNS = 4


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def symbol_count(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOL, ""))


def repeated_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _neighbour_equal(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items of a sorted array whose key equals that of a neighbour."""
    return F.filter(items, lambda x, i: F.coalesce(key(x) == key(F.get(items, i - 1)), F.lit(False))
                    | F.coalesce(key(x) == key(F.get(items, i + 1)), F.lit(False)))


def repeated_word_count(words: Column) -> Column:
    """Words that stand in a three-word window found twice or more in the text.

    Each window becomes one number, 34 bits of its hash above its position.
    Sorting these finds the windows that may repeat; only they are compared
    word by word, so the count is exact.
    """
    def window(w: Column, i: Column) -> Column:
        return F.concat_ws(" ", F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

    def count(w: Column) -> Column:
        keys = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.shiftleft(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), 30).bitwiseOR(i.cast("bigint")))
        suspects = let(F.sort_array(keys), lambda s: _neighbour_equal(s, lambda k: F.shiftright(k, 30)))
        exact = F.transform(suspects, lambda k: F.struct(
            window(w, k.bitwiseAND(F.lit((1 << 30) - 1)).cast("int")).alias("words"),
            k.bitwiseAND(F.lit((1 << 30) - 1)).cast("int").alias("at")))
        found = let(F.sort_array(exact), lambda s: _neighbour_equal(s, lambda k: k["words"]))
        places = F.sort_array(F.transform(found, lambda k: k["at"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))),
            F.lit(0), lambda a, b: a + b))

    return let(words, count)


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` maps the (never null) text and its words to a boolean."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _share_above(part: Column, whole: Column, percent: int) -> Column:
    return 100 * part > percent * whole


BASE_RULES = (
    Rule("few_words", lambda text, words: F.size(words) < 50),
    Rule("repeated_phrases", lambda text, words: _share_above(repeated_word_count(words), F.size(words), 50)),
)

TEXT_RULES = (
    Rule("symbols", lambda text, words: _share_above(symbol_count(text), F.size(words), 30)),
    Rule("repeated_lines", lambda text, words: let(
        F.size(F.filter(F.split(text, "\n"), lambda line: line != "")),
        lambda n: (n > 3) & _share_above(repeated_line_count(text), n, 30))),
    Rule("word_length", lambda text, words: let(
        F.char_length(F.array_join(words, "")),
        lambda n: (n < 2 * F.size(words)) | (n > 20 * F.size(words)))),
    Rule("capitals", lambda text, words: _share_above(
        F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", "")), F.char_length(F.regexp_replace(text, r"[^\p{L}]+", "")), 50)),
    Rule("no_letters", lambda text, words: _share_above(
        F.size(F.filter(words, lambda w: ~w.rlike(r"\p{L}"))), F.size(words), 50)),
)


def sampled(docs: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` texts for timing, read from a few of the input's files where it has files."""
    files = sorted(docs.inputFiles())
    if len(files) > 4:
        some = files[:: len(files) // 4][:4]
        docs = docs.sparkSession.read.schema(docs.select("text").schema).parquet(*some)
    n = docs.count()
    return docs.select("text").sample(fraction=min(1.0, rows / max(n, 1)), seed=seed)


def ordered_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejected texts per second of work on a sample, best first.

    Each rule runs a few times and its shortest time counts, as the first run includes compiling. Rules that
    differ by less than a step of four times keep their given order, so noise in the timing seldom matters.
    """
    sample = staged(sampled(docs, sample_rows).select(filled("text").alias("text")), "rule-sample")

    def measured(hit: Column) -> tuple[float, int]:
        """The shortest time that counting the hits takes, and their number."""
        counted = sample.select(words_of(F.col("text")).alias("words"), "text").agg(F.count_if(hit))
        times = []
        for _ in range(TIMED_RUNS):
            began = time.perf_counter()
            hits = counted.first()[0]
            times.append(time.perf_counter() - began)
        return min(times), hits

    plain, _ = measured(F.size("words") < 0)
    gain = {}
    for rule in rules:
        took, hits = measured(rule.rejects(F.col("text"), F.col("words")))
        gain[rule.name] = round(math.log((hits + 0.01) / max(took - plain, 0.01), 4))
    return sorted(rules, key=lambda rule: -gain[rule.name])


def cascade(rules: Sequence[Rule], text: Column, words: Column) -> Column:
    """True when no rule rejects the text; later rules run only on what earlier ones let pass."""
    return reduce(lambda rest, rule: F.when(F.coalesce(rule.rejects(text, words), F.lit(False)), F.lit(False))
                  .otherwise(rest), reversed(rules), F.lit(True))


def passing(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + TEXT_RULES) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with all their columns.

    A null text has no words, so ``few_words`` rejects it. Repeated rows are
    judged alike, and an empty table stays empty.
    """
    text = filled(docs["text"])
    return docs.where(let(words_of(text), lambda words: cascade(ordered_rules(docs, rules), text, words)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every text, and the verdict of all rules.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed and kept. ``base_failed`` marks texts with
    fewer than 50 words or with over half of their words in repeated phrases;
    the other rules judge the rest.
    """
    later = ordered_rules(docs, TEXT_RULES)
    counted = (
        docs.select("doc_id", filled("text").alias("text"))
        .withColumn("words", words_of(F.col("text")))
        .select("doc_id", "text", "words",
                F.size("words").cast("bigint").alias("n_words"),
                F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                symbol_count(F.col("text")).cast("bigint").alias("n_symbols"),
                repeated_line_count(F.col("text")).cast("bigint").alias("n_dup_lines"),
                repeated_word_count(F.col("words")).cast("bigint").alias("n_repeat_words")))
    failed = (F.col("n_words") < 50) | _share_above(F.col("n_repeat_words"), F.col("n_words"), 50)
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.when(failed, False).otherwise(cascade(later, F.col("text"), F.col("words"))).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the text quality of all documents."""
    return text_statistics(documents(spark, tables_dir))
