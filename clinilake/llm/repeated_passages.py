"""Removal of passages that repeat across documents, at any position.

A passage is a window of 50 words. A word goes if a window that covers it also
stands in a document with a smaller id; all windows are judged on the input.

1. Each window nominates a phrase of eight words, the one with the smallest
   hash, so equal windows nominate equal phrases. Phrases that two documents
   nominate are confirmed as recurring.
2. Documents with recurring phrases are streamed in shards of bounded size. The
   words of a shard's confirmed phrases are compiled to an Aho-Corasick automaton,
   which locates all their occurrences in the shard. So each document passes one
   automaton, however large the corpus is, and no automaton outgrows its shard.
3. A window is a candidate if its nominated phrase stands where the automaton found
   one. Candidates are compared by hash, in runs that nominate the
   same phrase. A run that a smaller document has too is settled as a whole.
   Single windows are only compared where different runs share a phrase.

A null text has no words. A null id comes after all others. Rows with equal id
and text are the same document, and each is returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.llm.stored import stored
from clinilake.llm.text import TextSlice, range_hashes, slices
from clinilake.sources.tables import read_table

WINDOW = 50
PHRASE = 8
LAST_ID = (1 << 63) - 1


def nominations(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, the smallest phrase hash in it, and the first word of that phrase."""
    firsts, hashes = texts.windows(PHRASE)
    smallest = np.full(len(texts.words), np.iinfo(np.uint64).max, np.uint64)
    smallest[firsts] = hashes
    places = np.arange(len(smallest))
    span, reach = WINDOW - PHRASE + 1, 1
    while reach < span and len(smallest) > reach:  # minima over twice as many phrases each time
        step = min(reach, span - reach)
        later = smallest[step:] < smallest[:-step]
        smallest[:-step] = np.where(later, smallest[step:], smallest[:-step])
        places[:-step] = np.where(later, places[step:], places[:-step])
        reach += step
    counts = np.diff(texts.word_bounds)
    starts = np.arange(len(texts.words))
    inside = starts + WINDOW <= np.repeat(texts.word_bounds[1:], counts)
    return starts[inside], smallest[inside], places[inside]


NOMINATED = "key long, id long, phrases array<struct<phrase: long, place: int>>"


def _nominated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            starts, phrases, places = nominations(texts)
            owner = texts.text_of_word[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (phrases[1:] != phrases[:-1]) | (owner[1:] != owner[:-1])
            bounds = np.searchsorted(owner[new], np.arange(len(texts) + 1))
            inner = pa.array((places - texts.word_bounds[owner])[new], pa.int32())
            found = pa.StructArray.from_arrays([pa.array(phrases[new].view(np.int64)), inner], ["phrase", "place"])
            yield pa.record_batch([part.column("key"), part.column("id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)], names=["key", "id", "phrases"])


def occurrences(texts: TextSlice, confirmed: np.ndarray) -> np.ndarray:
    """First word of every occurrence, in any of the texts, of the phrases that start at the confirmed words."""
    if not len(confirmed):
        return confirmed
    data = texts.data.tobytes()
    docs = [data[a:b].split() for a, b in zip(texts.bounds, texts.bounds[1:])]
    words = [w for doc in docs for w in doc]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for first in confirmed.tolist():
        automaton.add_word(f" {b' '.join(words[first : first + PHRASE]).decode()} ")
    automaton.make_automaton()
    # a blank on either side of each word, and a line break between texts
    stream = "\n".join([f" {b' '.join(doc).decode()} " if doc else " " for doc in docs])
    characters = np.cumsum((texts.data & 0xC0) != 0x80)
    lengths = characters[texts.ends - 1] - characters[texts.starts] + 1
    begins = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]) + 2 * texts.text_of_word + 1
    found = np.array([end - length + 2 for end, length in automaton.iter(stream)], np.int64)
    return np.searchsorted(begins, found)


RUNS = "key long, id long, start int, phrase long, run long, windows array<long>"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            confirmed = part.column("places")
            base = np.repeat(texts.word_bounds[:-1], confirmed.value_lengths().to_numpy())
            recurs = np.zeros(len(texts.words), bool)
            recurs[occurrences(texts, confirmed.flatten().to_numpy() + base)] = True
            starts, phrases, places = nominations(texts)
            chosen = recurs[places]
            starts, phrases = starts[chosen], phrases[chosen]
            if not len(starts):
                continue
            owner = texts.text_of_word[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (phrases[1:] != phrases[:-1]) | (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            after = np.append(first[1:], len(starts))
            windows = range_hashes(texts.words, starts, starts + WINDOW).view(np.int64)
            runs = range_hashes(texts.words, starts[first], starts[after - 1] + WINDOW).view(np.int64)
            of = pa.array(owner[first])
            yield pa.record_batch(
                [
                    part.column("key").take(of),
                    part.column("id").take(of),
                    pa.array((starts - texts.word_bounds[owner])[first], pa.int32()),
                    pa.array(phrases[first].view(np.int64)),
                    pa.array(runs),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(starts)), pa.int32()), pa.array(windows)),
                ],
                names=[c.split()[0] for c in RUNS.split(", ")],
            )


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key, spans`` of the documents that lose words: the ranges of words that repeat a smaller document."""
    texts = docs.select(_key().alias("key"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "text")
    nominated = stored(texts.mapInArrow(_nominated, NOMINATED))
    phrases = nominated.select("key", "id", F.inline("phrases"))
    recurring = phrases.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("phrase")
    wanted = phrases.join(recurring, "phrase").groupBy("key").agg(F.collect_set("place").alias("places"))
    runs = stored(texts.join(wanted, "key").select("key", "id", "text", "places").mapInArrow(_runs, RUNS))

    firsts = stored(runs.groupBy("run").agg(F.min("id").alias("first_id"), F.first("phrase").alias("phrase")))
    disputed = firsts.groupBy("phrase").agg(F.count("*").alias("n")).filter("n > 1").select("phrase")
    placed = runs.select("key", "id", "start", "run", F.size("windows").alias("n")).join(firsts.select("run", "first_id"), "run")
    copied = placed.filter("id > first_id").select("key", "start", (F.col("start") + F.col("n") + WINDOW - 1).alias("stop"))

    single = runs.join(firsts.join(disputed, "phrase").select("run", "first_id"), "run").filter("id = first_id")
    single = single.select("key", "id", "start", F.posexplode("windows").alias("offset", "window"))
    single = single.select("key", "id", (F.col("start") + F.col("offset")).alias("start"), "window")
    earliest = single.groupBy("window").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).filter("first_id < last_id")
    matched = single.join(earliest, "window").filter("id > first_id").select("key", "start", (F.col("start") + WINDOW).alias("stop"))
    return copied.union(matched).groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))


def _removed(texts: TextSlice, spans: pa.Array) -> np.ndarray:
    """Whether each word of a slice lies in a span."""
    cover = np.zeros(len(texts.words) + 1, np.int64)
    counts = np.nan_to_num(pc.list_value_length(spans).to_numpy(zero_copy_only=False)).astype(np.int64)
    flat, base = spans.flatten(), np.repeat(texts.word_bounds[:-1], counts)
    np.add.at(cover, flat.field("start").to_numpy() + base, 1)
    np.add.at(cover, flat.field("stop").to_numpy() + base, -1)
    return np.cumsum(cover)[:-1] > 0


DIGESTS = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            removed, data, bounds = _removed(texts, part.column("spans")), texts.data.tobytes(), texts.word_bounds
            lost = np.concatenate([[0], np.cumsum(removed)])
            digests = []
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                words = data[texts.bounds[i] : texts.bounds[i + 1]].split()
                if lost[b] > lost[a]:
                    words = [w for w, r in zip(words, removed[a:b].tolist()) if not r]
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(lost[bounds])), pa.array(digests, pa.string())], names=[c.split()[0] for c in DIGESTS.split(", ")])


def repeated_passage_digests(docs: DataFrame) -> DataFrame:
    """For every document its words, how many are removed, and a SHA-256 digest of the rest joined by spaces."""
    spans = repeated_spans(docs)
    return docs.select("doc_id", "text", _key().alias("key")).join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(_digests, DIGESTS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row")
        place = rows.type.get_field_index("text")
        whole = pa.RecordBatch.from_struct_array(rows).append_column("_spans", batch.column("spans"))
        for part, texts in slices(whole):
            removed = _removed(texts, part.column("_spans"))
            gone = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(gone, texts.starts[removed], 1)
            after = np.append(texts.starts[1:], len(texts.data))  # a word goes with the white space after it
            after = np.minimum(after, texts.bounds[1:][texts.text_of_word])
            np.add.at(gone, after[removed], -1)
            kept = np.cumsum(gone)[:-1] == 0
            sizes = np.concatenate([[0], np.cumsum(texts.count(kept))])
            text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(texts.data[kept].tobytes()))
            old = part.column(place)
            text = pc.if_else(old.is_null(), None, text.cast(old.type))
            yield pa.record_batch([text if i == place else c for i, c in enumerate(part.columns[:-1])], names=rows.type.names if hasattr(rows.type, "names") else [f.name for f in rows.type])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """All rows and columns, with the repeated passages cut from ``text``; what stays keeps its white space."""
    rows = docs.select(F.struct("*").alias("row"), _key().alias("key"))
    return rows.join(repeated_spans(docs), "key", "left").select("row", "spans").mapInArrow(_cut, docs.schema)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document of the corpus keeps once repeated passages are removed."""
    return repeated_passage_digests(read_table(spark, tables_dir, "documents"))
