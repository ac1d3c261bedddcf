"""Encoding with a SentencePiece model that keeps the place of every piece in the original text.

A model first rewrites a text: its compiled character map replaces the longest prefix
that it knows, again and again, and white space becomes a visible mark. Here that step
works on many texts at once and cuts them into segments. Each segment knows the bytes it
stands for, so a piece of the rewritten text leads back to a span of the original bytes.
The model's merges then run on the rewritten text, and give the ids of a plain encoding.

The pieces of a replaced prefix all lead to the whole prefix, the mark put before a text
to an empty span, and a byte of a character without a piece of its own to that byte.

A null text counts as empty and has no pieces. Texts are encoded whole, however long, one
or a few at a time. Rows keep their number, repeated ones too; only ``doc_id`` and ``text``
are read, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clinilake.llm.text import TextSlice, slices
from clinilake.sources.tables import read_table

MARK = "▁".encode()
BLANK = 0x20

ENCODED = "doc_id long, token_ids array<int>, span_starts array<long>, span_ends array<long>, decoded string"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, traced_bytes long"


def piece_model() -> bytes:
    """The piece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class CharacterMap:
    """The replacements of a model: a double-array trie of UTF-8 prefixes, and the texts that its leaves point to.

    The first four bytes give the size of the trie. A unit of it holds the byte that leads to it,
    the way to its children and whether one of them is a leaf; the texts end with a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
        self.texts = compiled[4 + size :]
        self.label = units & 0x800000FF
        self.children = (units >> 10) << ((units & 0x200) >> 6)
        self.has_leaf = (units >> 8) & 1 == 1
        self.leaf = units & 0x7FFFFFFF

    def matches(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and leaf of the prefixes that are replaced when each text is read from its start."""
        if not len(self.label) or not len(texts.data):
            return (np.zeros(0, np.int64),) * 3
        at = np.arange(len(texts.data))
        limit = np.repeat(texts.bounds[1:], np.diff(texts.bounds))
        ends, leaves = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        start, place, depth = at, np.full(len(at), self.children[0]), 0
        while len(start):
            byte = texts.data[start + depth].astype(np.int64)
            place = place ^ byte
            known = (place < len(self.label)) & (self.label[np.minimum(place, len(self.label) - 1)] == byte)
            start, unit = start[known], place[known]
            place, depth = unit ^ self.children[unit], depth + 1
            whole = self.has_leaf[unit]
            ends[start[whole]], leaves[start[whole]] = start[whole] + depth, self.leaf[place[whole]]
            more = start + depth < limit[start]
            start, place = start[more], place[more]
        start = np.flatnonzero(ends)
        end = ends[start]
        while (clash := np.flatnonzero(start[1:] < end[:-1]) + 1).size:  # a match that begins inside an earlier one
            first = clash[~np.isin(clash - 1, clash)]
            start, end = np.delete(start, first), np.delete(end, first)
        return start, end, leaves[start]

    def text_at(self, leaf: int) -> bytes:
        return self.texts[leaf : self.texts.index(b"\0", leaf)]


@dataclass(frozen=True)
class Rules:
    """How a model rewrites a text."""

    character_map: bytes
    mark_before: bool
    join_blanks: bool
    mark_blanks: bool


@dataclass
class Rewritten:
    """Rewritten texts, and for each segment of them its place there and in the original bytes."""

    data: bytes
    bounds: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    copied: np.ndarray

    def spans(self, at: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The original bytes behind the stretches ``at`` to ``to`` of the rewritten texts."""
        first = np.searchsorted(self.places, at, "right") - 1
        last = np.searchsorted(self.places, to, "left") - 1
        starts = np.where(self.copied[first], self.starts[first] + at - self.places[first], self.starts[first])
        return starts, np.where(self.copied[last], self.starts[last] + to - self.places[last], self.ends[last])


class Rewriter:
    def __init__(self, rules: Rules):
        self.rules = rules
        self.map = CharacterMap(rules.character_map) if rules.character_map else None
        self.blank = MARK if rules.mark_blanks else b" "

    def rewrite(self, texts: TextSlice) -> Rewritten:
        """Cut the texts into copied stretches, blanks and replaced prefixes, and put them together again."""
        data, bounds, size = texts.data, texts.bounds, len(texts.data)
        start, end, leaves = self.map.matches(texts) if self.map else (np.zeros(0, np.int64),) * 3
        inside = np.zeros(size + 1, np.int8)
        np.add.at(inside, start, 1)
        np.add.at(inside, end, -1)
        free = np.cumsum(inside[:-1]) == 0
        blanks = np.flatnonzero((data == BLANK) & free)

        known, which = np.unique(leaves, return_inverse=True)
        replaced = [self.map.text_at(int(leaf)).replace(b" ", self.blank) for leaf in known]
        pool = np.concatenate([data, np.frombuffer(b"".join([self.blank, *replaced]), np.uint8)])
        lengths = np.array([len(r) for r in replaced], np.int64)
        offsets = size + len(self.blank) + np.cumsum(lengths) - lengths

        marks = np.zeros(0, np.int64)
        if self.rules.join_blanks and self.rules.mark_blanks and size >= len(MARK):  # a mark that ends a text goes like a blank
            marks = np.flatnonzero((np.lib.stride_tricks.sliding_window_view(data, len(MARK)) == np.frombuffer(MARK, np.uint8)).all(1))
            marks = marks[free[marks]]
        cuts = np.unique(np.concatenate([bounds[:-1], blanks, blanks + 1, start, end, marks, marks + len(MARK)]))
        cuts = cuts[cuts < size]
        starts, ends = cuts, np.append(cuts[1:], size)
        source, length = starts.copy(), ends - starts
        copied, opens, closes = np.ones(len(cuts), bool), np.zeros(len(cuts), bool), np.zeros(len(cuts), bool)
        at = np.searchsorted(cuts, blanks)
        source[at], length[at], copied[at], opens[at], closes[at] = size, len(self.blank), False, True, True
        at = np.searchsorted(cuts, start)
        source[at], length[at], copied[at] = offsets[which], lengths[which], False
        opens[at] = np.array([r.startswith(self.blank) for r in replaced], bool)[which]
        closes[at] = np.array([r.endswith(self.blank) for r in replaced], bool)[which]

        trails = closes.copy()
        trails[np.searchsorted(cuts, marks)] = True

        owner = np.searchsorted(bounds, starts, "right") - 1
        if self.rules.join_blanks:
            full = np.flatnonzero(length)
            before = np.ones(len(full), bool)  # a text begins as if after a blank
            before[1:] = closes[full[:-1]] | (owner[full[1:]] != owner[full[:-1]])
            cut = full[before & opens[full]]
            source[cut] += len(self.blank)
            length[cut] -= len(self.blank)
            while True:
                full = np.flatnonzero(length)
                last = np.append(owner[full[1:]] != owner[full[:-1]], True)[: len(full)]
                cut = full[last & trails[full]]
                if not len(cut):
                    break
                length[cut] -= len(self.blank)
                trails[cut] = False
        if self.rules.mark_before:
            sizes = np.bincount(owner, length, len(texts))
            marked = np.flatnonzero(sizes > 0 if self.rules.join_blanks else np.diff(bounds) > 0)
            at = np.searchsorted(owner, marked)
            source, length = np.insert(source, at, size), np.insert(length, at, len(self.blank))
            starts, ends = np.insert(starts, at, bounds[marked]), np.insert(ends, at, bounds[marked])
            copied, owner = np.insert(copied, at, False), np.insert(owner, at, marked)
        full = length > 0
        source, length, starts, ends, copied, owner = (x[full] for x in (source, length, starts, ends, copied, owner))
        places = np.cumsum(length) - length
        total = int(length.sum())
        made = pool[np.repeat(source - places, length) + np.arange(total)]
        return Rewritten(made.tobytes(), np.append(places, total)[np.searchsorted(owner, np.arange(len(texts) + 1))], places, starts, ends, copied)


class PieceEncoder:
    """A model whose own rewriting is turned off, so that it takes rewritten texts."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        definition = ModelProto.FromString(model)
        kinds = definition.SentencePiece
        if not definition.trainer_spec.byte_fallback or definition.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("pieces can only be traced if the model falls back to bytes and marks white space before words")
        if any(p.type == kinds.USER_DEFINED for p in definition.pieces):
            raise ValueError("models with pieces defined by a user are not supported")
        spec = definition.normalizer_spec
        self.rewriter = Rewriter(Rules(spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces))
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in definition.pieces])
        self.names = [str(i) for i in range(len(self.sizes))]
        self.whole = SentencePieceProcessor(model_proto=model)
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.merges = SentencePieceProcessor(model_proto=definition.SerializeToString())

    def encode(self, texts: TextSlice) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The ids of each text, and the span of every piece in the bytes of the slice."""
        made = self.rewriter.rewrite(texts)
        bounds = made.bounds.tolist()
        ids = self.merges.encode_as_numpy([made.data[a:b].decode() for a, b in zip(bounds, bounds[1:])], num_threads=1)
        sizes = self.sizes[np.concatenate(ids)] if ids else np.zeros(0, np.int64)
        ends = np.cumsum(sizes)
        if int(sizes.sum()) != len(made.data):
            raise ValueError("the pieces of a text don't add up to it")
        return ids, *made.spans(ends - sizes, ends)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.whole.decode(ids, num_threads=1) if ids else []


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """This worker's encoder, kept from task to task."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def encode_pieces(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """Each document's piece ids, the bytes of the text that each piece stands for, and what the ids decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(model or piece_model())  # a model file, less than a MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for part, texts in slices(batch):
                ids, starts, ends = own.encode(texts)
                counts = np.array([len(i) for i in ids])
                bounds, base = np.concatenate([[0], np.cumsum(counts)]), np.repeat(texts.bounds[:-1], counts)
                columns = [part.column("doc_id"), _lists(bounds, np.concatenate(ids).astype(np.int32)), _lists(bounds, starts - base), _lists(bounds, ends - base)]
                decoded = pa.array(own.decode([i.tolist() for i in ids]), pa.string())
                yield pa.record_batch([*columns, decoded], names=["doc_id", "token_ids", "span_starts", "span_ends", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def piece_digests(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """Each document's number of pieces, digests of its ids and its decoded text, and how many bytes its pieces lead back to."""
    shared = docs.sparkSession.sparkContext.broadcast(model or piece_model())

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        name = own.names.__getitem__
        for batch in batches:
            for part, texts in slices(batch):
                found, starts, ends = own.encode(texts)
                # pieces of one replaced prefix share its span, which counts once
                fresh = np.maximum(0, ends - np.maximum(starts, np.append(0, ends[:-1])))
                reach = np.append(0, np.cumsum(fresh))
                bounds = np.concatenate([[0], np.cumsum([len(i) for i in found])]).astype(np.int64)
                ids = [i.tolist() for i in found]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_tokens": pa.array(np.diff(bounds)),
                        "ids_sha256": [digest(",".join(map(name, i))) for i in ids],
                        "decoded_sha256": [digest(d) for d in own.decode(ids)],
                        "traced_bytes": pa.array(np.diff(reach[bounds])),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(run, DIGESTS)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece counts and digests for every document of the corpus."""
    return piece_digests(read_table(spark, tables_dir, "documents"))
