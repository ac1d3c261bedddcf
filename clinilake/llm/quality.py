"""Quality rules applied as a cascade, the rule that rejects most per second first.

A rule rejects a text or lets it pass; a text is kept if every rule lets it
pass, so the order changes the time taken and never the result. The order comes
from a sample, on which each rule's running time and rejections are measured.
A rejected text is not shown to the rules that follow.

A null text counts as empty, and has no words. Repeated rows are judged alike.
Only the text is read; ``filter_documents`` returns the rows it keeps unchanged,
with all columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from time import perf_counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.llm.text import BYTE_VALUES, SPACE, TextSlice, mix, range_hashes, slices
from clinilake.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_CAPITALS = 0.5
MAX_DUPLICATE_BYTES = 0.3
WORD_LENGTH = (2.0, 15.0)

#: Rows on which the rules are timed.
SAMPLE_ROWS = 2000

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[ord("A") : ord("Z") + 1] = True
SMALL = np.zeros(256, bool)
SMALL[ord("a") : ord("z") + 1] = True


def n_words(texts: TextSlice) -> np.ndarray:
    return np.diff(texts.word_bounds)


def word_chars(texts: TextSlice) -> np.ndarray:
    """Code points in words: the bytes that are neither white space nor continue a character."""
    return texts.count(~SPACE[texts.data] & ((texts.data & 0xC0) != 0x80))


def n_symbols(texts: TextSlice) -> np.ndarray:
    return texts.count(SYMBOLS[texts.data])


def _in_repeats(texts: TextSlice, owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices sorted by (text, hash), and whether each equals the one before it."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    return order, same


def _duplicate_lines(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text and length of each line that holds a word and equals an earlier line of its text."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.union1d(texts.bounds[:-1], breaks + 1)
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))
    ends = ends - ((ends > starts) & (texts.data[np.maximum(ends - 1, 0)] == 0x0A))
    worded = np.searchsorted(texts.starts, starts) < np.searchsorted(texts.starts, ends)
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(texts.bounds, starts, "right") - 1
    order, same = _in_repeats(texts, owner, range_hashes(BYTE_VALUES[texts.data], starts, ends))
    return owner[order[same]], (ends - starts)[order[same]]


def n_duplicate_lines(texts: TextSlice) -> np.ndarray:
    return np.bincount(_duplicate_lines(texts)[0], minlength=len(texts))


def n_repeated_words(texts: TextSlice) -> np.ndarray:
    """Words inside a window of three words that their text holds twice or more."""
    first, hashes = texts.windows(3)
    order, same = _in_repeats(texts, texts.text_of_word[first], hashes)
    same[:-1] |= same[1:]
    covered = np.zeros(len(texts.words) + 2, bool)
    for i in range(3):
        covered[first[order[same]] + i] = True
    return np.bincount(texts.text_of_word[covered[: len(texts.words)]], minlength=len(texts))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextSlice], np.ndarray]


def too_short(texts: TextSlice) -> np.ndarray:
    return n_words(texts) < MIN_WORDS


def repetitive(texts: TextSlice) -> np.ndarray:
    return 100 * n_repeated_words(texts) > MAX_REPEATED_PERCENT * n_words(texts)


def symbol_heavy(texts: TextSlice) -> np.ndarray:
    return n_symbols(texts) > MAX_SYMBOLS_PER_WORD * n_words(texts)


def shouting(texts: TextSlice) -> np.ndarray:
    """Most basic Latin letters are capitals."""
    large, small = texts.count(CAPITALS[texts.data]), texts.count(SMALL[texts.data])
    return large > MAX_CAPITALS * (large + small)


def duplicate_lines(texts: TextSlice) -> np.ndarray:
    """Much of the text is lines that it has already had."""
    owner, lengths = _duplicate_lines(texts)
    return np.bincount(owner, lengths, len(texts)) > MAX_DUPLICATE_BYTES * np.diff(texts.bounds)


def odd_word_length(texts: TextSlice) -> np.ndarray:
    mean = word_chars(texts) / np.maximum(1, n_words(texts))
    return (mean < WORD_LENGTH[0]) | (mean > WORD_LENGTH[1])


BASE_RULES = (Rule("too_short", too_short), Rule("repetitive", repetitive))
STYLE_RULES = (
    Rule("symbol_heavy", symbol_heavy),
    Rule("shouting", shouting),
    Rule("duplicate_lines", duplicate_lines),
    Rule("odd_word_length", odd_word_length),
)


def cascade(texts: TextSlice, rules: Sequence[Rule]) -> np.ndarray:
    """Whether each text passes every rule; a rule sees what the ones before it let pass."""
    passed = np.ones(len(texts), bool)
    for rule in rules:
        if not len(texts):
            break
        rejected = rule.rejects(texts)
        if rejected.any():
            passed[np.flatnonzero(passed)[rejected]] = False
            texts = texts.only(~rejected)
    return passed


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling rejections per second, measured on about ``sample_rows`` texts.

    The texts stay in the tasks; a row for each rule comes back.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in batches:
            for _, texts in slices(batch):
                for i, rule in enumerate(rules):
                    alone = TextSlice(texts.data, texts.bounds)
                    began = perf_counter()
                    rejected[i] += int(rule.rejects(alone).sum())
                    seconds[i] += perf_counter() - began
        yield pa.record_batch({"rule": pa.array(range(len(rules)), pa.int32()), "seconds": seconds, "rejected": rejected})

    rows = docs.count()
    sample = docs.select("text").sample(min(1.0, sample_rows / max(1, rows)), seed=1)
    found = sample.mapInArrow(measure, "rule int, seconds double, rejected long")
    totals = {r.rule: (r.r or 0) / max(r.s or 0.0, 1e-9) for r in found.groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("r")).collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-totals.get(i, 0.0), i))]


def filter_documents(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The rows whose text passes every rule."""
    ordered = order_rules(docs, rules)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield part.filter(pa.array(cascade(texts, ordered)))

    return docs.mapInArrow(keep, docs.schema)


RATING = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def rate_documents(docs: DataFrame) -> DataFrame:
    """Each document's measures and verdict.

    The measures are wanted for every document, so the base rules are read off
    them; the cascade judges the texts that these leave.
    """
    ordered = order_rules(docs, STYLE_RULES)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words, repeated = n_words(texts), n_repeated_words(texts)
                failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
                kept = ~failed
                kept[~failed] = cascade(texts.only(~failed), ordered)
                columns = [part.column("doc_id"), words, word_chars(texts), n_symbols(texts), n_duplicate_lines(texts), repeated, failed, kept]
                yield pa.record_batch([pa.array(c) for c in columns], names=[c.split()[0] for c in RATING.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(rate, RATING)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document of the corpus."""
    return rate_documents(read_table(spark, tables_dir, "documents"))
