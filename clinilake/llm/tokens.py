"""Byte-pair encoding of a corpus in which recurring chunks of text are encoded once.

A text is cut where a rolling hash of its last words says so. Copied passages
are therefore cut alike wherever they stand, and a worker that has met a chunk
looks it up. A new chunk is put together from its words in the same way.

Where two chunks meet, the words at the join are encoded together and compared
with their own encodings. If they differ, the two chunks are encoded as one, and
so on until the pieces agree with the whole.

This takes a tokenizer that drops white space and never joins words across it;
any other is refused. Both stores have a fixed number of entries. When one is
full, only what is used again is kept, which costs time and never changes a result.

A null text counts as empty and has no tokens. Rows keep their number, repeated
ones too; only ``doc_id`` and ``text`` are read, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clinilake.llm.text import TextSlice, slices
from clinilake.sources.tables import read_table

#: Words between two cuts on average, and words that decide on a cut.
CHUNK_WORDS = 64
CUT_WINDOW = 4

WORD_ENTRIES = 250_000
CHUNK_ENTRIES = 20_000

ENCODED = "doc_id long, n_tokens long, token_ids string, decoded string"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def word_tokenizer() -> str:
    """The definition of the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class Pieces:
    """Encoded pieces of text: the ids of each, in decimal, and what they decode to."""

    def __init__(self):
        self.ids: dict[bytes, str] = {}
        self.decoded: dict[bytes, str] = {}

    def __len__(self) -> int:
        return len(self.ids)

    def add(self, pieces: Iterable[bytes], ids: Iterable[str], decoded: Iterable[str]) -> None:
        pieces = list(pieces)
        self.ids.update(zip(pieces, ids))
        self.decoded.update(zip(pieces, decoded))


class ChunkEncoder:
    """Encodes texts from pieces that it has encoded before."""

    def __init__(self, definition: str, word_entries: int = WORD_ENTRIES, chunk_entries: int = CHUNK_ENTRIES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.names = [str(i) for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        ids, decoded = self.encode(["a", "b", " a \n b\t"])
        if " ".join(ids[:2]) != ids[2] or not decoded[2].startswith(decoded[0]) or not decoded[2].endswith(decoded[1]):
            raise ValueError("this tokenizer has tokens for white space")
        self.glue = decoded[2][len(decoded[0]) : len(decoded[2]) - len(decoded[1])]
        self.word_entries, self.chunk_entries = word_entries, chunk_entries
        self.words, self.older_words, self.chunks = Pieces(), Pieces(), Pieces()
        self.silent: set[bytes] = set()  # words without a token

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> tuple[list[str], list[str]]:
        ids, name = self.ids(texts), self.names.__getitem__
        return [" ".join(map(name, i)) for i in ids], self.tokenizer.decode_batch(ids, skip_special_tokens=False)

    def joined(self, pieces: Pieces, keys: Sequence[bytes]) -> tuple[str, str]:
        """Ids and decoded text of pieces that follow one another."""
        ids, decoded = map(pieces.ids.__getitem__, keys), map(pieces.decoded.__getitem__, keys)
        if self.silent:
            ids, decoded = filter(None, ids), filter(None, decoded)
        return " ".join(ids), self.glue.join(decoded)

    def learn_words(self, words: set[bytes]) -> None:
        missing = words - self.words.ids.keys()
        again = missing & self.older_words.ids.keys()
        self.words.add(again, [self.older_words.ids[w] for w in again], [self.older_words.decoded[w] for w in again])
        new = list(missing - again)
        ids, decoded = self.encode([w.decode() for w in new])
        self.words.add(new, ids, decoded)
        self.silent.update(w for w, i in zip(new, ids) if not i)

    def chunks_of(self, texts: TextSlice) -> list[list[bytes]]:
        first, hashes = texts.windows(CUT_WINDOW)
        cut = np.zeros(len(texts.words) + 1, bool)
        cut[first[hashes % np.uint64(CHUNK_WORDS) == 0] + CUT_WINDOW] = True
        cut[texts.word_bounds] = True
        cuts = np.flatnonzero(cut)
        data = texts.data.tobytes()
        starts, ends = texts.starts[cuts[:-1]].tolist(), texts.ends[cuts[1:] - 1].tolist()
        chunks = [data[a:b] for a, b in zip(starts, ends)]
        bounds = np.searchsorted(cuts, texts.word_bounds).tolist()
        return [chunks[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode_slice(self, texts: TextSlice) -> list[tuple[str, str]]:
        """Ids and decoded text of each text of a slice."""
        if len(self.words) > self.word_entries:
            self.older_words, self.words = self.words, Pieces()
        if len(self.chunks) > self.chunk_entries:
            self.chunks = Pieces()
        docs = self.chunks_of(texts)
        new = {c: c.split() for doc in docs for c in doc if c not in self.chunks.ids}
        meet = [(a.rsplit(None, 1)[-1], b.split(None, 1)[0]) for doc in docs for a, b in zip(doc, doc[1:])]
        self.learn_words({*chain.from_iterable(new.values()), *chain.from_iterable(meet)})
        made = [self.joined(self.words, words) for words in new.values()]
        self.chunks.add(new, [ids for ids, _ in made], [decoded for _, decoded in made])
        together = self.ids([f"{a.decode()} {b.decode()}" for a, b in meet])
        agree = iter([" ".join(map(self.names.__getitem__, ids)) == self.joined(self.words, pair)[0] for pair, ids in zip(meet, together)])
        return [self.assembled(doc, [next(agree) for _ in doc[1:]]) for doc in docs]

    def assembled(self, chunks: list[bytes], agree: list[bool]) -> tuple[str, str]:
        """The chunks of a text joined; those that don't agree where they meet are encoded as one."""
        if all(agree):
            return self.joined(self.chunks, chunks)
        runs = [[chunks[0]]]
        for chunk, fits in zip(chunks[1:], agree):
            if fits:
                runs.append([chunk])
            else:
                runs[-1].append(chunk)
        texts, whole = [b" ".join(r) for r in runs], Pieces()
        whole.add(texts, *self.encode([t.decode() for t in texts]))
        return self.joined(whole, texts)


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder(definition: str) -> ChunkEncoder:
    """This worker's encoder, which keeps its stores from task to task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        _ENCODERS.clear()
        _ENCODERS[key] = ChunkEncoder(definition)
    return _ENCODERS[key]


def _encoded(docs: DataFrame, definition: str, schema: str, finish) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a tokenizer file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for part, texts in slices(batch):
                found = own.encode_slice(texts)
                counts = [ids.count(" ") + 1 if ids else 0 for ids, _ in found]
                columns = [part.column("doc_id"), counts, [finish(i) for i, _ in found], [finish(d) for _, d in found]]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))], names=[c.split()[0] for c in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encode_documents(docs: DataFrame, definition: str | None = None) -> DataFrame:
    """Each document's tokens, as decimal ids joined by a space, and what they decode to."""
    return _encoded(docs, definition or word_tokenizer(), ENCODED, str)


def token_digests(docs: DataFrame, definition: str | None = None) -> DataFrame:
    """Each document's number of tokens, and SHA-256 digests of its ids and its decoded text."""
    return _encoded(docs, definition or word_tokenizer(), DIGESTS, lambda s: hashlib.sha256(s.encode()).hexdigest())


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests for every document of the corpus."""
    return token_digests(read_table(spark, tables_dir, "documents"))
