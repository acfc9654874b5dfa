"""Packs tokenized documents into training sequences of equal length.

Documents are placed one after the other, as they arrive. Of all windows that a document fits
into, and a new one, it goes to that which keeps the sum of squared counts of partly filled
windows smallest, counted by fill level. No level then piles up, so later documents find a gap
of their size. The levels are an array of counts, whatever the number of open windows.

Each task packs the documents of its partition; nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.text import read_corpus, text_of

VOCABULARY = "byte_bpe_50k.json"
WINDOW = 1024
END_OF_DOCUMENT = 0
#: Partly filled windows that a task holds at most (4 bytes a token) before it closes them all.
MAX_OPEN = 8192
#: A token never reaches over a single blank between two other characters, so texts are cut there
#: and each different piece is encoded once.
CUT = re.compile(r"(?<=\S)(?= \S)")
#: A blank beside other white space. Texts without one can be cut before every blank, which is faster.
WIDE_BLANK = re.compile(r" (?:\s|(?<=\s ))")
CHARS_AT_ONCE = 1 << 20
MAX_KNOWN = 1_000_000
#: Bytes of token ids in one batch of results.
BATCH_BYTES = 16 << 20

#: Part of a document: its id, tokens of the document before the part, the part's token ids (4 bytes
#: each) and all tokens of the document.
Piece = tuple[object, int, bytes, int]


def split_at_blanks(text: str) -> list[str]:
    """Pieces of a text that have the same tokens alone as in the text."""
    if "\0" in text or WIDE_BLANK.search(text):
        return CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        words = self.tokenizer.get_vocab()
        # A byte-level vocabulary spells each byte as one character.
        self.lengths = np.zeros(max(words.values()) + 1, np.int64)
        self.lengths[list(words.values())] = list(map(len, words))
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        parts, start = [], 0
        while start < len(text):
            cut = CUT.search(text, start + CHARS_AT_ONCE)
            end = cut.start() if cut else len(text)
            parts.append(self._encode_pieces(split_at_blanks(text[start:end])))
            start = end
        return b"".join(parts)

    def _encode_pieces(self, pieces: list[str]) -> bytes:
        new = set(pieces).difference(self.known)
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known, new = {}, set(pieces)
        # Pieces between two cuts have the same tokens in any company, so they are encoded together.
        inner = [p for p in new if p[:1] == " " and not p[-1].isspace()]
        ids = self._ids("".join(inner))
        ends = np.cumsum([len(p.encode()) for p in inner])
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="right") * 4
        data, start = ids.tobytes(), 0
        for piece, end in zip(inner, ends.tolist()):
            self.known[piece] = data[start:end]
            start = end
        for piece in new:
            if piece not in self.known:
                self.known[piece] = self._ids(piece).tobytes()
        return b"".join(map(self.known.__getitem__, pieces))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks that a worker process runs, so that later ones know the words of earlier ones."""
    return Encoder(vocabulary)


class Packer:
    """Online packing of pieces into windows; finished windows come out as lists of pieces."""

    def __init__(self, window: int = WINDOW, max_open: int = MAX_OPEN):
        self.window, self.max_open = window, max_open
        self._start()

    def _start(self) -> None:
        window = self.window
        self.waiting: list[list[list[Piece]]] = [[] for _ in range(window + 1)]
        self.open = 0
        # Windows by fill level. A new window raises one count and a full one lowers one, so these
        # two count half: then the change of the sum is the difference of two levels everywhere.
        self.levels = np.zeros(window + 1)
        self.levels[0], self.levels[window] = 0.5, -0.5

    def level_for(self, size: int) -> int:
        """The fill level whose windows a piece of ``size`` tokens should go to; 0 is a new window."""
        before, after = self.levels[:self.window + 1 - size], self.levels[size:]
        change = np.where(before > 0, after - before, np.inf)
        return len(change) - 1 - int(np.argmin(change[::-1]))  # the fullest of equally good ones

    def add(self, doc: object, ids: bytes) -> Iterator[list[Piece]]:
        """Full windows of a long document, then the window that its rest fills up, if any."""
        tokens, start = len(ids) // 4, 0
        while tokens - start >= self.window:
            yield [(doc, start, ids[4 * start:4 * (start + self.window)], tokens)]
            start += self.window
        if start == tokens:
            return
        size = tokens - start
        level = self.level_for(size)
        window = self.waiting[level].pop() if level else []
        window.append((doc, start, ids[4 * start:], tokens))
        if level:
            self.levels[level] -= 1
            self.open -= 1
        if level + size == self.window:
            yield window
            return
        self.waiting[level + size].append(window)
        self.levels[level + size] += 1
        self.open += 1
        if self.open > self.max_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """All open windows, without padding: the emptiest ones are cut to fill up the fullest, and
        the last one is cut into lengths that are powers of two."""
        left = [window for level in self.waiting for window in level]
        fills = [level for level, windows in enumerate(self.waiting) for _ in windows]
        self._start()
        spare: list[Piece] = []
        first, last = 0, len(left) - 1
        while first <= last:
            window, gap = left[last], self.window - fills[last]
            last -= 1
            while gap and (spare or first <= last):
                if not spare:
                    spare, first = left[first], first + 1
                piece, rest = cut(spare.pop(), gap)
                window.append(piece)
                gap -= len(piece[2]) // 4
                if rest:
                    spare.append(rest)
            if not gap:
                yield window
            else:
                spare = window[::-1]
        while spare:
            size = 1 << (sum(len(p[2]) for p in spare) // 4).bit_length() - 1
            window = []
            while size:
                piece, rest = cut(spare.pop(), size)
                window.append(piece)
                size -= len(piece[2]) // 4
                if rest:
                    spare.append(rest)
            yield window


def cut(piece: Piece, size: int) -> tuple[Piece, Piece | None]:
    """The first ``size`` tokens of a piece and the rest, if there is one."""
    doc, start, ids, tokens = piece
    if len(ids) <= 4 * size:
        return piece, None
    return (doc, start, ids[:4 * size], tokens), (doc, start + size, ids[4 * size:], tokens)


def as_batch(windows: list[list[Piece]], id_type: pa.DataType) -> pa.RecordBatch:
    pieces = [piece for window in windows for piece in window]
    lengths = np.array([len(p[2]) // 4 for p in pieces], np.int64)
    ends = np.cumsum([len(w) for w in windows])
    before = np.cumsum(lengths) - lengths
    offsets = before - np.repeat(before[ends - [len(w) for w in windows]], [len(w) for w in windows])
    parts = pa.StructArray.from_arrays(
        [pa.array([p[0] for p in pieces], id_type), pa.array([p[1] for p in pieces], pa.int64()), pa.array(lengths),
         pa.array(offsets), pa.array([p[3] for p in pieces], pa.int64())], ["id", "start", "length", "offset", "doc_tokens"])
    return pa.record_batch({"ids": pa.array([b"".join(p[2] for p in w) for w in windows], pa.binary()),
                            "pieces": pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), parts)})


def pack_partition(vocabulary, window: int, max_open: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(vocabulary.value), Packer(window, max_open)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        done, id_type = [], None
        for batch in batches:
            id_type = batch["id"].type
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                done.extend(packer.add(doc, encoder.encode(text.as_py()) + end))
                if len(done) * window * 4 >= BATCH_BYTES:
                    yield as_batch(done, id_type)
                    done = []
        done.extend(packer.close())
        if done:
            yield as_batch(done, id_type)

    return run


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                   max_open: int = MAX_OPEN) -> DataFrame:
    """Training sequences of ``window`` tokens: ``sequence_id``, ``ids`` (token ids, 4 bytes each, little-endian)
    and ``pieces``, which tells for each part the document's ``id``, ``start`` there, ``length``, ``offset`` in
    the sequence and the document's ``doc_tokens``.

    Every document ends with token 0. Documents longer than a window fill whole ones first; others are only
    cut where a task closes its last windows. Those that stay shorter have a power of two as length. The
    numbers of sequences repeat as long as the partitions of ``docs`` do. ``vocabulary`` is a file on the
    machine that plans the job; tasks get its content. Null and empty texts are one token long; repeated rows
    and rows without an id are packed like others; an empty table gives no sequences.
    """
    with open(vocabulary, encoding="utf-8") as file:
        held = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    packed = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).mapInArrow(
        pack_partition(held, window, max_open),
        f"ids binary, pieces array<struct<id: {id_type}, start: long, length: long, offset: long, doc_tokens: long>>")
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces")


def document_pieces(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in the packed sequences. The vocabulary file defaults to the
    byte-level one in the folder that ``TOKENIZER_DIR`` names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    sequences = pack_documents(read_corpus(spark, base_dir, "documents").select("doc_id", "text"), vocabulary)
    ids = F.substring("ids", 4 * F.col("p.offset").cast("int") + 1, 4 * F.col("p.length").cast("int"))
    return sequences.select("sequence_id", "ids", F.explode("pieces").alias("p")).select(
        F.col("p.id").alias("doc_id"), "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "p.doc_tokens",
        "sequence_id", "p.offset")
