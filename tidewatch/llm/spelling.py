"""Spelling variants: words that differ by one letter, and the frequent form each belongs to.

All words form a trie, and all words read backwards another. A word with a letter
skipped is a node of each: the letters before the gap and those after it. Two words that differ by one replaced letter
share such a pair of node numbers, and a word with a letter too many shares it with
the shorter word, cut at that place. So neighbours are found by equality of two numbers, without
comparing words and without missing any.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.exact_dedup import folded
from tidewatch.llm.staging import staged

#: Letters of a word: basic Latin, and Latin-1 from A with grave to y with diaeresis.
LETTERS = r"[A-Za-zÀ-ÿ]+"

#: Node numbers: the part of the sorted words above, the count within the part below.
PART_BITS = 40


def words_in(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of letters in every ``text``, with A-Z in lower case. Null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(folded("text"), F.lit(LETTERS), F.lit(0))).alias("word"))


class _Trie:
    """Numbers the nodes of a trie whose words come in sorted order; only the last word's path is kept."""

    def __init__(self, first_number: int):
        self.word, self.path, self.next = "", [first_number], first_number + 1

    def add(self, word: str) -> list[int]:
        """The nodes from the root to the end of ``word``."""
        shared = len(os.path.commonprefix((self.word, word)))
        new = len(word) - shared
        self.path = self.path[: shared + 1] + list(range(self.next, self.next + new))
        self.word, self.next = word, self.next + new
        return self.path


def _with_nodes(words: DataFrame, nodes: str) -> DataFrame:
    """``words`` (id, word) with the array ``nodes`` of each word's trie nodes, root first, and its place in the order.

    The words are sorted in parts. Beginnings that several parts share are beginnings of a part's first
    word; these few words are numbered on their own, and every part uses their numbers.
    """
    parts = staged(words.repartitionByRange("word").withColumn("part", F.spark_partition_id()), "sorted-words")
    firsts = sorted(parts.groupBy("part").agg(F.min("word").alias("word")).collect())
    trie, shared = _Trie(0), []
    for row in firsts:
        shared.append((row["word"], list(trie.add(row["word"]))))
    place = {row["part"]: k for k, row in enumerate(firsts)}

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, own = None, _Trie(0)
        for table in tables:
            found, order = [], []
            for now, word in zip(table["part"].to_pylist(), table["word"].to_pylist()):
                if now != part:
                    part, count = now, 0
                    own = _Trie((place[part] + 1) << PART_BITS)
                    near = shared[place[part]: place[part] + 2]
                path = own.add(word)
                known = max((len(os.path.commonprefix((word, first))), numbers) for first, numbers in near)
                found.append(known[1][: known[0] + 1] + path[known[0] + 1:])
                order.append((place[part] << PART_BITS) + count)
                count += 1
            yield pa.RecordBatch.from_arrays(
                [table["id"], table["word"], pa.array(found, pa.list_(pa.int64())), pa.array(order, pa.int64())],
                ["id", "word", nodes, "place"])

    return (parts.repartition("part").sortWithinPartitions("part", "word").select("id", "word", "part")
            .mapInArrow(run, f"id bigint, word string, {nodes} array<bigint>, place bigint"))


def _gaps(words: DataFrame) -> DataFrame:
    """(before, after, skips, first, id, n): every word cut at every place, with and without a letter skipped there.

    ``first`` marks a skipped letter that doesn't repeat the one before it: skipping either gives the same word.
    """
    letters, after = F.split("word", ""), F.reverse("behind")
    repeats = F.transform(letters, lambda letter, i: F.coalesce(letter == F.get(letters, i - 1), F.lit(False)))

    def gap(before: Column, after: Column, skips: bool, first: Column) -> Column:
        return F.struct(before.alias("before"), after.alias("after"), F.lit(skips).alias("skips"), first.alias("first"))

    cuts = F.zip_with("before", after, lambda x, y: gap(x, y, False, F.lit(False)))
    skips = F.transform(repeats, lambda repeated, i: gap(F.get("before", i), F.get(after, i + 1), True, ~repeated))
    return words.select(F.explode(F.concat(cuts, skips)).alias("gap"), "id", "n").select("gap.*", "id", "n")


def _neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best): how many neighbours a word has and the most frequent one, as (n, minus its id).

    Words that share a pair of nodes differ in the letter at the gap alone, so a group has no more members than
    there are letters, and one without a gap.
    """
    member = F.struct("id", "n", "skips", "first")
    groups = (_gaps(words).groupBy("before", "after").agg(F.collect_list(member).alias("members"))
              .where((F.size("members") > 1) & F.exists("members", lambda m: m["skips"])))

    def near(one: Column, other: Column) -> Column:
        replaced = one["skips"] & other["skips"] & (one["id"] != other["id"])
        return replaced | (one["first"] & ~other["skips"]) | (other["first"] & ~one["skips"])

    found = groups.select(F.explode(F.transform("members", lambda one: F.struct(
        one["id"].alias("id"), F.transform(F.filter("members", lambda other: near(one, other)), lambda other: F.struct(
            other["n"].alias("n"), (-other["id"]).alias("minus"))).alias("near")))).alias("m")).select("m.*")
    return found.where(F.size("near") > 0).groupBy("id").agg(
        F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("best"))


def _ends(links: DataFrame) -> DataFrame:
    """``links`` (id, root) followed to the last one: each round joins them with themselves and doubles their reach."""
    links = staged(links, "spelling-links")
    while True:
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("onward"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = staged(links.join(onward, "root", "left").select("id", F.coalesce("onward", "root").alias("root")),
                       "spelling-links")


def spelling_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """Group the occurrences in ``word`` by spelling.

    Words of fewer letters or occurrences are left out, null ones too. Two words are near if one
    inserted, deleted or replaced letter turns one into the other. A word's ``form`` is its most frequent near word (of
    equally frequent ones the first by code point), if that is at least ``factor`` times, and more than once, as frequent.
    Returns one row per distinct word: word, form, root (the last form reached from form to form; the word
    itself if it has none), n, n_near and form_n. No words give no rows; other columns are ignored.
    """
    counted = (words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= min_count))
    counts = staged(counted, "word-counts")
    forward = _with_nodes(counts.select(F.lit(0).cast("bigint").alias("id"), "word"), "before")
    forward = staged(forward.select(F.col("place").alias("id"), "word", "before").join(counts, "word"), "word-tries")
    backward = _with_nodes(forward.select("id", F.reverse("word").alias("word")), "behind")
    near = _neighbours(forward.join(backward.select("id", "behind"), "id"))

    names = forward.select("id", "word", "n")
    fits = (F.col("best.n") >= factor * F.col("n")) & (F.col("best.n") > F.col("n"))
    linked = staged(names.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(fits, -F.col("best.minus")).alias("form_id"), F.when(fits, F.col("best.n")).alias("form_n")), "near-words")
    ends = _ends(linked.where("form_id IS NOT NULL").select("id", F.col("form_id").alias("root")))
    forms = names.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    roots = ends.join(names.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").drop("root")
    return linked.join(forms, "form_id", "left").join(roots, "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
