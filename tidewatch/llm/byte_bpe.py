"""Byte-level BPE of whole texts, with the work on repeated content done once.

The vocabulary's split rule starts a new part at every space that stands between
two other characters, and merges never cross parts. A text may therefore be cut
at such a *safe cut* and its pieces encoded alone. ``ChunkEncoder`` remembers the
ids of chunks of text: they end where a rolling hash over the last bytes says so,
hence at the same places wherever a passage turns up.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm.staging import documents, filled

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that is too long for tiktoken, whose pattern then runs out of stack.
VERY_LONG = 100_000
VERY_LONG_SPACE = re.compile(rf"\s{{{VERY_LONG}}}")

#: Chunks that one task remembers; past this many its memory starts afresh.
CHUNKS_KEPT = 20_000

#: Bytes in the rolling hash, and the mean length of a chunk in bytes.
ROLLING_BYTES = 16
CHUNK_BYTES = 1024


def load_encoding(folder: str):
    """The tiktoken encoding of the vocabulary in ``folder``."""
    import tiktoken

    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: END_OF_TEXT_ID})


def _is_safe_cut(text: str, at: int) -> bool:
    return 0 < at < len(text) - 1 and not text[at - 1].isspace() and not text[at + 1].isspace()


def safe_cut_after(text: str, start: int) -> int:
    """The first safe cut at ``start`` or later, or -1."""
    at = text.find(" ", start)
    while at >= 0 and not _is_safe_cut(text, at):
        at = text.find(" ", at + 1)
    return at


def last_safe_cut(text: str) -> int:
    """The last safe cut of a text, or -1."""
    at = text.rfind(" ")
    while at >= 0 and not _is_safe_cut(text, at):
        at = text.rfind(" ", 0, at)
    return at


class TextEncoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, folder: str):
        self.folder, self.encoding = folder, load_encoding(folder)

    def _slowly(self, text: str) -> list[int]:
        """The ids by the slower tokenizers library, which takes any text."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(self.folder, TOKENIZER_FILE))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        if len(text) >= VERY_LONG and VERY_LONG_SPACE.search(text):
            ids = self._slowly(text)
        elif END_OF_TEXT in text:
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        return np.fromiter(ids, "<u4", len(ids)).tobytes()

    def decode(self, ids: bytes) -> str:
        return self.encoding.decode(np.frombuffer(ids, "<u4").tolist())


def chunks(text: str) -> list[str]:
    """Cut a text where the hash of the last ``ROLLING_BYTES`` bytes is a multiple of ``CHUNK_BYTES``."""
    data = text.encode()
    if len(data) < 2 * ROLLING_BYTES:
        return [text] if text else []
    values = _GEAR[np.frombuffer(data, np.uint8)]
    width = 1
    while width < ROLLING_BYTES:  # windows of 1, 2, 4, ... bytes
        values = values[width:] + values[:-width] * np.uint32(pow(_FACTOR, width, 1 << 32))
        width *= 2
    cuts = np.flatnonzero(values >> np.uint32(8) & np.uint32(CHUNK_BYTES - 1) == 0) + ROLLING_BYTES
    bounds = [0, *cuts.tolist(), len(data)]
    parts, start = [], 0
    for end in bounds[1:]:
        while end < len(data) and data[end] & 0xC0 == 0x80:  # not inside a character
            end += 1
        if end > start:
            parts.append(data[start:end].decode())
            start = end
    return parts


_FACTOR = 0x9E3779B1
_GEAR = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


class ChunkEncoder(TextEncoder):
    """Encodes texts chunk by chunk, each distinct chunk once.

    A remembered chunk has ids for its middle, from its first safe cut to its
    last. What lies around a join, the end of one chunk and the start of the next,
    is encoded anew as one text; a chunk without a safe cut joins it
    whole, so both sides always agree with the ids of the uncut text.
    """

    def __init__(self, folder: str):
        super().__init__(folder)
        self.known: dict[str, tuple[str, bytes | None, str]] = {}

    def _learned(self, chunk: str) -> tuple[str, bytes | None, str]:
        """Text before the first safe cut, ids up to the last one, text after it."""
        if len(self.known) >= CHUNKS_KEPT:
            self.known.clear()
        first, last = safe_cut_after(chunk, 0), last_safe_cut(chunk)
        parts = (chunk, None, "") if first < 0 else (
            chunk[:first], super().encode(chunk[first:last]), chunk[last:])
        self.known[chunk] = parts
        return parts

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return super().encode(text)
        ids, open_end = [], ""
        for chunk in chunks(text):
            head, middle, tail = self.known.get(chunk) or self._learned(chunk)
            open_end += head
            if middle is not None:
                ids += [super().encode(open_end), middle]
                open_end = tail
        return b"".join([*ids, super().encode(open_end)])


def token_digests(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Encode and decode every text, and digest both results.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8). A null
    text counts as empty, repeated rows give repeated rows, and other columns
    are left out. ``tokenizer_dir`` must exist on every executor.
    """
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_dir)
        for table in tables:
            out = []
            for text in table["text"]:
                ids = encoder.encode(text.as_py())
                decoded = encoder.decode(ids).encode()
                out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string())))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", filled("text").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(documents(spark, tables_dir), tokenizer_dir or os.environ["TOKENIZER_DIR"])
