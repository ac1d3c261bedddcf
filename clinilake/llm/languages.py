"""Language identification that labels the spans of mixed-language text.

Each word gets a score for every language: the mean log probability of its
character trigrams. Only languages whose training texts use the word's script
are candidates. The Viterbi algorithm then finds the labels with the highest
total score, less a penalty for each change of language, so that a single odd
word doesn't break a span. A document's language is the one that most of its
letters are labelled with.

A null text, or one without a letter, is ``und`` with score 0. Ties go to the
language that comes first in code-point order. The model has a fixed size: a row
of trigram scores and of scripts for each language. Repeated rows are labelled
alike, and columns other than those named are ignored.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.llm.text import slices
from clinilake.sources.tables import read_table

#: Cost of a change of language, in units of log probability.
SWITCH_PENALTY = 12.0

#: Training texts per language, at most; more texts don't change the scores of trigrams noticeably.
TRAINING_TEXTS = 4000

TRIGRAM_BUCKETS = 1 << 16

UNDETERMINED = "und"

#: First code point of each run of scripts, and the script's number; 0 is for signs that every language uses.
SCRIPTS = (
    (0x0000, 0), (0x0041, 1), (0x005B, 0), (0x0061, 1), (0x007B, 0), (0x00AA, 1), (0x00AB, 0), (0x00B5, 1), (0x00B6, 0),
    (0x00BA, 1), (0x00BB, 0), (0x00C0, 1), (0x0300, 0), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6),
    (0x0900, 7), (0x0980, 8), (0x0E00, 9), (0x0E80, 8), (0x10A0, 10), (0x1100, 11), (0x1200, 8), (0x1E00, 1), (0x1F00, 2),
    (0x2000, 0), (0x2C00, 8), (0x2E00, 0), (0x3040, 12), (0x3100, 8), (0x3400, 13), (0xA000, 8), (0xAC00, 11), (0xD7B0, 8), (0xF900, 13), (0xFB00, 8), (0xFF00, 0),
    (0xFF21, 1), (0xFF3B, 0), (0xFF41, 1), (0xFF5B, 0), (0xFF66, 8), (0xFFE0, 0), (0x10000, 8), (0x1F000, 0),
    (0x20000, 13), (0x323B0, 0),
)
SCRIPT_STARTS, SCRIPT_NUMBERS = np.array(SCRIPTS).T
N_SCRIPTS = 14
OTHER_SCRIPT = 8

#: Bytes of text that are labelled side by side; a step of the search costs the same for one text as for many.
BYTES_AT_ONCE = 2 << 20

#: Trigram scores that are looked up at a time.
SCORES_AT_ONCE = 1 << 20


@cache
def character_kinds() -> np.ndarray:
    """For each code point 2 if it is a letter, 1 if it is a mark that belongs to one, else 0."""
    kinds = {"L": 2, "M": 1}
    return np.array([kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.int8)


def scripts_of(chars: np.ndarray) -> np.ndarray:
    """The script of each letter or mark; 0 for digits, signs and white space."""
    scripts, kinds = SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, chars, "right") - 1], character_kinds()[chars]
    return np.where(kinds == 0, 0, np.where((kinds == 2) & (scripts == 0), OTHER_SCRIPT, scripts))


class Words(NamedTuple):
    """The words with a letter of some texts, as trigrams."""

    trigrams: np.ndarray  # a bucket for each trigram
    bounds: np.ndarray  # word i has the trigrams bounds[i] up to bounds[i + 1]
    scripts: np.ndarray  # the script of each word
    letters: np.ndarray  # the letters of each word
    text: np.ndarray  # the text that each word belongs to


def words_of(texts: list[str]) -> Words:
    """Trigrams span a word with a blank on either side; letters are in lower case."""
    lowered = (" " + "  ".join(texts) + " ").replace("\u0130", "i").lower()  # the one letter that would become two
    chars = np.frombuffer(lowered.encode("utf-32-le"), np.uint32)
    scripts = scripts_of(chars)
    letter = scripts > 0
    edges = np.diff(letter.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    lengths = ends - starts
    sums = np.concatenate([[0], np.cumsum(character_kinds()[chars] == 2)])
    letters = sums[ends] - sums[starts]
    blanked = np.where(letter, chars, 32).astype(np.uint64)
    mixed = (blanked[:-2] * np.uint64(0x9E3779B1) + blanked[1:-1] * np.uint64(0x85EBCA6B) + blanked[2:] * np.uint64(0xC2B2AE35)) & np.uint64(0xFFFFFFFF)
    buckets = ((mixed * np.uint64(0x27D4EB2F) & np.uint64(0xFFFFFFFF)) >> np.uint64(16)).astype(np.int64)
    text_starts = np.cumsum([0, *(len(t) + 2 for t in texts[:-1])])
    return Words(buckets[letter[1:-1]], np.concatenate([[0], np.cumsum(lengths)]), scripts[starts], letters, np.searchsorted(text_starts, starts, "right") - 1)


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # log probability by trigram bucket and language
    uses: np.ndarray  # whether a language uses a script


def train(labelled: DataFrame, most: int = TRAINING_TEXTS) -> Model:
    """Fit the model on ``text`` and ``lang``, using about ``most`` texts of each language.

    Rows without text or language teach nothing. Which texts are used follows from
    their hash, so that a rerun learns the same. Trigrams are counted in the tasks;
    the driver gets a count for each language and bucket.
    """
    known = labelled.select("text", "lang").dropna()
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((TRIGRAM_BUCKETS, 0)), np.zeros((N_SCRIPTS, 0), bool))
    share = reduce(lambda c, x: c.when(F.col("lang") == x, min(1.0, most / sizes[x])), languages[1:], F.when(F.col("lang") == languages[0], min(1.0, most / sizes[languages[0]])))
    sample = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, _ in slices(batch):
                for lang, texts in part.to_pandas().groupby("lang")["text"]:
                    words = words_of(list(texts))
                    counts = np.bincount(words.trigrams, minlength=TRIGRAM_BUCKETS + N_SCRIPTS)
                    counts[TRIGRAM_BUCKETS:] += np.bincount(words.scripts, minlength=N_SCRIPTS)
                    found[lang] = found.get(lang, 0) + counts
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([lang] * len(at)), "bucket": at, "n": counts[at]})

    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((TRIGRAM_BUCKETS + N_SCRIPTS, len(languages)))
    table[counts["bucket"], counts["lang"].map({x: i for i, x in enumerate(languages)})] = counts["n"]
    trigrams, scripts = table[:TRIGRAM_BUCKETS] + 0.1, table[TRIGRAM_BUCKETS:]
    return Model(languages, np.log(trigrams / trigrams.sum(0)), scripts > 0.001 * scripts.sum(0))


def label_words(model: Model, words: Words, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word by the Viterbi algorithm, for all texts side by side."""
    n, k = len(words.letters), len(model.languages)
    if not n or not k:
        return np.zeros(n, np.int64)
    scores, start = np.empty((n, k)), 0
    while start < n:  # a long text has too many trigrams to look up at once
        stop = max(start + 1, int(np.searchsorted(words.bounds, words.bounds[start] + SCORES_AT_ONCE // k, "right")) - 1)
        a, b = words.bounds[start], words.bounds[stop]
        scores[start:stop] = np.add.reduceat(model.scores[words.trigrams[a:b]], words.bounds[start:stop] - a)
        start = stop
    uses = model.uses[words.scripts]
    scores[~uses & uses.any(1, keepdims=True)] = -1e6
    firsts = np.flatnonzero(np.diff(words.text, prepend=-1))
    lengths = np.diff(np.append(firsts, n))
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]  # the texts that have an i-th word come first
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    came = np.full((n, k), -1, np.int16)  # the language before; -1 for no change
    total = scores[firsts]
    for i in range(1, lengths[0]):
        live = alive[i]
        total = total[:live]
        best = total.argmax(1)
        switch = total[np.arange(live), best] - penalty
        at = firsts[:live] + i
        changes = total < switch[:, None]
        came[at] = np.where(changes, best[:, None], -1)
        finished = np.where(changes, switch[:, None], total) + scores[at]
        scores[at] = finished
        total = finished
    labels = np.zeros(n, np.int64)
    lasts = firsts + lengths - 1
    labels[lasts] = scores[lasts].argmax(1)
    for i in range(lengths[0] - 1, 0, -1):
        at = firsts[: alive[i]] + i
        before = came[at, labels[at]]
        labels[at - 1] = np.where(before < 0, labels[at], before)
    return labels


PREDICTED = "lang_pred string, score double"


def spans(model: Model, text: str) -> list[tuple[str, str]]:
    """The spans of a text and their languages; white space and signs belong to the word before."""
    words = words_of([text])
    labels = label_words(model, words)
    starts = np.flatnonzero(np.diff(_letters(text).astype(np.int8), prepend=0) == 1)
    firsts = np.flatnonzero(np.diff(labels, prepend=-1))
    cuts = [0, *starts[firsts[1:]].tolist(), len(text)]
    return [(model.languages[labels[f]], text[a:b]) for f, a, b in zip(firsts, cuts, cuts[1:])]


def _letters(text: str) -> np.ndarray:
    return scripts_of(np.frombuffer(text.encode("utf-32-le"), np.uint32)) > 0


def predict(docs: DataFrame, model: Model, *keep: str) -> DataFrame:
    """The columns ``keep`` with the language of ``text`` and the share of its letters in that language.

    Columns that are called like the results are replaced by them.
    """
    keep = [c for c in keep if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the number of languages only
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema), PREDICTED])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in batches:
            for part, _ in slices(batch, "text to label", BYTES_AT_ONCE):
                words = words_of([t or "" for t in part.column("text to label").to_pylist()])
                share = np.zeros((part.num_rows, len(names)))
                if len(names) > 1:
                    np.add.at(share, (words.text, label_words(shared.value, words)), words.letters)
                share[:, -1] = share.sum(1) == 0
                share /= share.sum(1, keepdims=True)
                found = share.argmax(1)
                score = np.where(found == len(names) - 1, 0.0, share.max(1))
                yield pa.record_batch([*(part.column(c) for c in keep), pa.array(names[found], pa.string()), pa.array(score)], names=[*keep, "lang_pred", "score"])

    return docs.select(*keep, F.col("text").alias("text to label")).mapInArrow(label, schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, which the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    found = predict(docs, model, "doc_id")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
