"""Toxic documents and the sentences that make them so, learnt from document labels.

Only whole documents are labelled. Each sentence gets a chance of being toxic from
its words, and a document is toxic unless all its sentences are clean
(noisy-or). Fitting the document labels through that formula teaches the
weights of words, which then point to single sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.staging import documents, filled, staged
from tidewatch.llm.word_hashes import hashed_words, text_slices
from tidewatch.sources.tables import read_table

#: At most so many labelled documents are used for fitting.
SAMPLE_DOCS = 6000

#: A word gets a weight if toxic documents hold it this many standard deviations more often than chance.
DEVIATIONS = 4.5

#: The first bytes of a word also count as a word, so that its forms share what they teach.
BEGINNINGS = (4, 6)

_BREAK = np.zeros(256, bool)
_BREAK[list(b".!?\n")] = True
_WORDS_ONLY = np.arange(256, dtype=np.uint8)
_WORDS_ONLY[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of known words, sorted, with their weights, and the log-odds of a sentence without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


#: Knows no words and finds nothing toxic.
UNTAUGHT = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -10.0)


def _weights(words: np.ndarray, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of each word, 0 for those not known."""
    if not len(known):
        return np.zeros(len(words))
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, weights[at], 0.0)


def sentence_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, sentence number and start byte of every word, and each text's first word number.

    Each word stands there several times, whole and by its beginnings.
    A sentence ends with a full stop, an exclamation or question mark, or a line end.
    """
    hashes, starts, _, first = hashed_words(_WORDS_ONLY[data], bounds, BEGINNINGS)
    forms = 1 + len(BEGINNINGS)
    starts = np.repeat(starts, forms)
    breaks = np.cumsum(_BREAK[data])
    return hashes.ravel(), breaks[starts] if len(starts) else starts, starts, first * forms


def _runs(values: np.ndarray) -> np.ndarray:
    """The first index of each run of equal values."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def telling_words(sample: DataFrame, share: float) -> np.ndarray:
    """The words that toxic texts of ``sample`` (text, toxic) hold far more often than others, as sorted hashes.

    ``share`` is the part of the sample that is toxic.
    """
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for row, end, data, bounds in text_slices(table["text"]):
                words, _, _, first = sentence_words(data, bounds)
                found = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
                owner = np.repeat(np.arange(row, end), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), table["toxic"].take(pa.array(owner))], ["word", "toxic"])

    by_chance = F.col("seen") * share
    counts = sample.mapInArrow(run, "word bigint, toxic int").groupBy("word").agg(
        F.count("*").alias("seen"), F.sum("toxic").alias("hits"))
    told = counts.where((F.col("hits") >= 4) & (F.col("hits") - by_chance > DEVIATIONS * F.sqrt(by_chance * (1 - share))))
    return np.sort(np.array([r["word"] for r in told.select("word").collect()], np.int64).view(np.uint64))


def known_words(sample: DataFrame, known: np.ndarray) -> DataFrame:
    """For each text of ``sample`` its number of sentences, the known words as places in ``known``, and their sentences."""
    shared = sample.sparkSession.sparkContext.broadcast(known)

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for table in tables:
            for row, end, data, bounds in text_slices(table["text"]):
                words, sentences, _, first = sentence_words(data, bounds)
                cuts = list(zip(first[:-1], first[1:]))
                told = np.isin(words, known)
                place = np.searchsorted(known, words).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([len(_runs(sentences[a:b])) for a, b in cuts], pa.int64()),
                    pa.array([place[a:b][told[a:b]].tobytes() for a, b in cuts], pa.binary()),
                    pa.array([sentences[a:b][told[a:b]].astype(np.int64).tobytes() for a, b in cuts], pa.binary()),
                    table["toxic"][row:end]], ["n_sentences", "words", "sentences", "toxic"])

    return sample.mapInArrow(run, "n_sentences bigint, words binary, sentences binary, toxic int")


def fit(known: np.ndarray, docs: list[tuple[int, np.ndarray, np.ndarray, int]], steps: int = 200, rate: float = 0.2,
        shrink: float = 1e-4) -> ToxicityModel:
    """Fit the weights of ``known`` words to documents as ``known_words`` gives them.

    Sentences without known words all have the same odds, so their number is enough.
    """
    docs = [d for d in docs if d[0]]
    toxic = np.array([d[3] for d in docs], bool)
    if toxic.all() or not toxic.any():
        return UNTAUGHT
    n_sentences = np.array([d[0] for d in docs])
    words, sentences = (np.concatenate([d[i] for d in docs]) for i in (1, 2))
    owner = np.repeat(np.arange(len(docs)), [len(d[1]) for d in docs])
    starts = _runs(owner * (int(sentences.max(initial=0)) + 1) + sentences)
    of_word = np.repeat(np.arange(len(starts)), np.diff([*starts, len(words)]))
    of_sentence = owner[starts]
    plain = n_sentences - np.bincount(of_sentence, minlength=len(docs))

    weight, bias = np.zeros(len(known)), np.log(toxic.sum() / n_sentences.sum())
    mean, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        odds = np.clip(bias + np.bincount(of_word, weight[words], len(starts)), -30, 30)
        total = np.bincount(of_sentence, np.logaddexp(0, odds), len(docs)) + plain * np.logaddexp(0, bias)
        slope = np.where(toxic, -1 / np.expm1(np.maximum(total, 1e-6)), 1.0) / len(docs)  # total: -log of the chance that all is clean
        by_sentence = slope[of_sentence] / (1 + np.exp(-odds))
        change = np.append(np.bincount(words, by_sentence[of_word], len(known)) + shrink * weight,
                           by_sentence.sum() + (slope * plain).sum() / (1 + np.exp(-bias)))
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
        move = rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weight -= move[:-1]
        bias -= move[-1]
    return ToxicityModel(known, weight, float(bias))


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit a model to ``labels`` (doc_id, toxic) of ``docs``, at most ``sample_docs`` of them.

    Words are counted where the texts are; only the telling ones reach the
    driver. Without labels of both kinds every text scores close to 0.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .select(F.col("doc_id").alias("__id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("__id"), "toxic").limit(sample_docs))
    # The sample's bound makes its side of the join safe to broadcast.
    sample = staged(docs.select("doc_id", filled("text").alias("text")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("__id")).select("text", "toxic"), "labelled-texts")
    share = sample.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return UNTAUGHT
    known = telling_words(sample, share)
    return fit(known, [(r["n_sentences"], np.frombuffer(r["words"], np.int32), np.frombuffer(r["sentences"], np.int64), r["toxic"])
                       for r in known_words(sample, known).collect()])


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text).

    Returns doc_id, score (0 to 1), and the start byte and score of the worst
    sentence (null when there are no words). A null or empty text scores 0;
    repeated rows score alike; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.words, model.weights, model.bias))

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, bias = shared.value
        for table in tables:
            for row, end, data, bounds in text_slices(table["text"]):
                words, sentences, starts, first = sentence_words(data, bounds)
                owner = np.repeat(np.arange(end - row), np.diff(first))
                runs = _runs(owner * (int(sentences.max(initial=0)) + 1) + sentences)
                odds = bias + np.add.reduceat(_weights(words, known, weights), runs) if len(runs) else np.zeros(0)
                owner = owner[runs]
                total = np.bincount(owner, np.logaddexp(0, odds), end - row)
                order = np.lexsort((-odds, owner))
                worst = order[_runs(owner[order])]
                where, chance = np.full(end - row, -1), np.zeros(end - row)
                where[owner[worst]] = starts[runs[worst]] - bounds[owner[worst]]
                chance[owner[worst]] = 1 / (1 + np.exp(-odds[worst]))
                yield pa.RecordBatch.from_arrays(
                    [table["doc_id"][row:end], pa.array(-np.expm1(-total)), pa.array(where, pa.int64(), mask=where < 0),
                     pa.array(chance, mask=where < 0)],
                    ["doc_id", "score", "worst_start", "worst_score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", filled("text").alias("text")).mapInArrow(
        run, f"doc_id {kind}, score double, worst_start bigint, worst_score double")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen one label in five."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = documents(spark, tables_dir)
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_start", "worst_score")
