"""Finding credentials in text: known forms, and strings that look random.

Everything is column expressions. Known forms are three patterns. The rest are
long unbroken strings in which some window of characters has a high Shannon
entropy for its character class; the window slides by one character and only
the two counts that change are updated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.quality_rules import let
from tidewatch.llm.staging import documents, filled


@dataclass(frozen=True)
class KnownForm:
    """A pattern whose matches count when the value in its last group has ``least`` characters."""

    kind: str
    pattern: str
    #: Every match holds one of these, which is quicker to look for.
    signs: tuple[str, ...] = ()
    least: int = 0


KNOWN_FORMS = (
    KnownForm("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ("=", ":"), 6),
    KnownForm("access", r"AKIA[A-Z0-9]{16,}", ("AKIA",)),
    KnownForm("hex", r"[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class RandomString:
    """Strings of one character class, with the entropy in bits that makes a window suspicious."""

    kind: str
    pattern: str
    alphabet: str
    window: int
    bits: float


DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
RANDOM_STRINGS = (
    RandomString("random_hex", r"(?<![A-Za-z0-9+/_=-])(?:[0-9a-f]{20,}|[0-9A-F]{20,})(?![A-Za-z0-9+/_=-])",
                 DIGITS + "abcdef", 20, 3.0),
    RandomString("random_text", r"[A-Za-z0-9+/_=-]{20,}", DIGITS + LETTERS + LETTERS.upper() + "+/_=-", 20, 3.7),
)

#: Strings that are long but public: digits alone or joined by dashes, underscores
#: or slashes, and UUIDs. Words are told by their letters, see ``made_of_words``.
ALLOWED = (
    r"^[0-9/_=+-]+$",
    r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
)

#: Letter pairs that are frequent in European languages. Of random pairs, a tenth is among them.
WORD_PAIRS = """
    ad ai al an ar as at au be ca ce ch co da de di ea ed ei el em en er es eu ge ha he hi ic ie in io is it la
    le li ll ma me nd ne ng no ns nt on or os ou qu ra re ri ro sc se si st ta te th ti to ue un ur us ve
""".split()

#: The share of frequent pairs from which letters are taken for words.
WORD_SHARE = 0.3

#: Matches are located in blocks of this many, so the work stays in proportion to their number.
BLOCK = 512


def located(text: Column, pattern: str, kind: str, possible: Column | None = None) -> Column:
    """All matches of ``pattern``, left to right: array of (start, kind, end, match), in characters.

    The text between matches comes from splitting at the pattern; a match
    starts where the lengths before it end. Texts for which ``possible`` is
    false are taken to have none.
    """
    span = "struct<start:int,kind:string,end:int,match:string>"

    def walk(block: Column, start: Column) -> Column:
        empty = F.struct(start.alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

        def step(acc: Column, piece: Column) -> Column:
            begin = acc["at"] + F.char_length(piece["gap"])
            end = begin + F.char_length(F.coalesce(piece["match"], F.lit("")))
            one = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["match"].alias("match"))
            return F.struct(end.alias("at"), F.array_append(acc["spans"], one).cast(f"array<{span}>").alias("spans"))

        return F.aggregate(block, empty, step)

    def blocks(pieces: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))
        first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("done"))
        return F.flatten(F.aggregate(
            starts, first,
            lambda acc, i: let(walk(F.slice(pieces, i, BLOCK), acc["at"]), lambda w: F.struct(
                w["at"].alias("at"), F.array_append(acc["done"], w["spans"]).cast(f"array<array<{span}>>").alias("done"))),
            lambda acc: acc["done"]))

    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    spans = F.filter(let(pieces, blocks), lambda s: s["match"].isNotNull())
    likely = text.rlike(pattern) if possible is None else possible & text.rlike(pattern)
    return F.when(likely, spans).otherwise(F.array().cast(f"array<{span}>"))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms; matches do not overlap within a kind."""
    def found(form: KnownForm) -> Column:
        signs = [text.contains(sign) for sign in form.signs]
        spans = located(text, form.pattern, form.kind, reduce(or_, signs) if signs else None)
        if not form.least:
            return spans
        return F.filter(spans, lambda s: F.char_length(F.regexp_extract(s["match"], form.pattern, 2)) >= form.least)

    return F.concat(*map(found, KNOWN_FORMS))


def highest_entropy(string: Column, alphabet: str, window: int) -> Column:
    """The largest Shannon entropy, in bits a character, of any window of the string.

    A string shorter than the window gives 0. The state is the count of each
    character of the alphabet in the window and the sum of c * log2(c) over them.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def slide(codes: Column) -> Column:
        start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("sum"),
                         F.lit(float("inf")).alias("least"))

        def step(acc: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.when(i >= window, F.get(codes, i - window))
            counts = F.transform(acc["counts"], lambda c, k: c + (k == new).cast("int")
                                 - F.coalesce((k == old).cast("int"), F.lit(0)))
            joined, left = F.get(acc["counts"], new), F.get(acc["counts"], old)
            change = F.when(new.eqNullSafe(old), F.lit(0.0)).otherwise(
                weight(joined + 1) - weight(joined)
                + F.coalesce(weight(left - 1) - weight(left), F.lit(0.0)))
            return let(acc["sum"] + change, lambda total: F.struct(
                counts.alias("counts"), total.alias("sum"),
                F.when(i >= window - 1, F.least(acc["least"], total)).otherwise(acc["least"]).alias("least")))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda acc: F.greatest(
            F.lit(0.0), math.log2(window) - acc["least"] / window))

    codes = F.transform(F.split(string, ""), lambda ch: F.instr(F.lit(alphabet), ch))
    return F.when(F.char_length(string) >= window, let(codes, slide)).otherwise(F.lit(0.0))


def made_of_words(string: Column) -> Column:
    """Whether a string has no digit and its letters, taken as a whole, pair up as they do in words."""
    frequent = F.regexp_count(string, F.lit(f"(?i)(?={'|'.join(WORD_PAIRS)})"))
    return ~string.rlike("[0-9]") & (frequent >= WORD_SHARE * F.regexp_count(string, F.lit("(?=[A-Za-z]{2})")))


def random_secrets(text: Column) -> Column:
    """Spans of strings that look random, are on no allow-list and not made of words."""
    allowed = "|".join(ALLOWED)

    def found(form: RandomString) -> Column:
        def suspicious(span: Column) -> Column:
            string = F.lower(span["match"]) if form.kind == "random_hex" else span["match"]
            return ~string.rlike(allowed) & ~made_of_words(string) & (highest_entropy(string, form.alphabet, form.window) >= form.bits)

        # The six letters of hex alone never reach the entropy that counts.
        possible = text.rlike("[0-9]") if form.kind == "random_hex" else None
        return F.filter(located(text, form.pattern, form.kind, possible), suspicious)

    return F.concat(*map(found, RANDOM_STRINGS))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of every span by start, then kind as declared, joined by commas."""
    kinds = F.array(*[F.lit(f.kind) for f in (*KNOWN_FORMS, *RANDOM_STRINGS)])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, the spans of known forms (``known``) and of random strings outside them (``random``).

    Spans hold start, kind, end (exclusive) and match. A null or empty text has
    none; repeated rows are scanned alike; other columns are left out.
    """
    text = F.col("text")
    return (docs.select("doc_id", filled("text").alias("text"))
            .select("doc_id", known_secrets(text).alias("known"), random_secrets(text).alias("random"))
            .select("doc_id", "known", F.filter("random", lambda r: ~F.exists(
                "known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))).alias("random")))


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, other columns unchanged.

    A null text stays null. Where spans overlap, their whole extent becomes one mark.
    """
    text = filled(docs["text"])

    def cut(spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(
            F.sort_array(spans), start,
            lambda acc, s: F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"),
                F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(
                    F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))))
                .otherwise(acc["parts"]).alias("parts")),
            lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.lit(2**31 - 1))))

    clean = let(F.concat(known_secrets(text), random_secrets(text)),
                lambda spans: F.when(F.size(spans) > 0, cut(spans)).otherwise(docs["text"]))
    return docs.withColumn("text", clean)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the secrets in all documents."""
    found = with_secrets(documents(spark, tables_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(form.kind) for form in KNOWN_FORMS],
        F.sha2(_listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("known", "random")).alias("spans"))
