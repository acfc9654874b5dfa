"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens at their edges than the whole text has. Here
each document is encoded once; the tokens' places in the text are then joined with the
sections' intervals. A token that crosses a boundary belongs to the section that holds more
of its bytes, and to the earlier one if both hold as many. So section counts add up to the
document's count.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import read_corpus, text_of

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Where a text may be cut before byte pairs are merged; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECTION_END = "\n"
#: The pattern's search for the end of white space needs a stack as deep as the run is long, so long
#: runs are cut out first. These are the characters that the pattern takes for white space.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")

RESULT = "n_tokens long, sections array<struct<first_char: long, n_chars: long, n_tokens: long>>"


def load_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of lines ``<token in base 64> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Encodes texts with a vocabulary, runs of white space of any length included."""
    coder = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    one_piece = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        for run in LONG_BLANKS.finditer(text):
            # By the pattern the last blank before a word is not part of the run's piece.
            end = run.end() - (run.end() < len(text))
            ids += coder.encode_ordinary(text[start:run.start()]) + one_piece.encode_ordinary(text[run.start():end])
            start = end
        return ids + coder.encode_ordinary(text[start:])

    return encode


def section_counts(text: str, encode: Callable[[str], list[int]], lengths: np.ndarray,
                   end: str = SECTION_END) -> tuple[int, list[dict]]:
    """Tokens of a text and of its sections, each of which ends after ``end``."""
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.cumsum(lengths[encode(text)])
    starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
    bounds = np.append(np.flatnonzero(data == ord(end)) + 1, len(data))
    bounds = np.unique(bounds[bounds > 0])
    # Half of a token or more before a boundary puts the whole token before it. A token longer
    # than a section may pass several boundaries, so its middle decides.
    owner = np.searchsorted(2 * bounds, starts + ends, side="left")
    tokens = np.bincount(owner, minlength=len(bounds))
    chars = np.cumsum((data & 0xC0) != 0x80)[bounds - 1]
    first = np.concatenate([[0], chars[:-1]])[:len(chars)]
    return len(ends), [{"first_char": int(a), "n_chars": int(b - a), "n_tokens": int(t)}
                       for a, b, t in zip(first, chars, tokens)]


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_tokens`` and ``sections`` (lines, with place, length and tokens) of every row.

    ``vocabulary`` is a file on the machine that plans the job; tasks get its content. Null and
    empty texts have no tokens and no sections.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(vocabulary))
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value)
        lengths = np.zeros(max(ranks.value.values()) + 1, np.int64)
        for token, rank in ranks.value.items():
            lengths[rank] = len(token)
        kind = pa.list_(pa.struct({"first_char": pa.int64(), "n_chars": pa.int64(), "n_tokens": pa.int64()}))
        for batch in batches:
            counts = [section_counts(t.as_py(), encode, lengths) for t in batch["text"]]
            yield pa.record_batch({"id": batch["id"], "n_tokens": pa.array([c[0] for c in counts], pa.int64()),
                                   "sections": pa.array([c[1] for c in counts], kind)})

    return docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, {RESULT}")


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines. The vocabulary file defaults to the
    multilingual one in the folder that ``TOKENIZER_DIR`` names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = count_tokens(read_corpus(spark, base_dir, "documents").select("doc_id", "text"), vocabulary)
    return counted.withColumnRenamed("id", "doc_id")
