"""Pack documents into training sequences along a space-filling curve.

Each document's token counts are hashed and projected to three dimensions.  Its position along
a Hilbert curve through that space is a single sort key, and documents that are near on the
curve use similar words.  One range sort by that key puts similar documents side by side, and
every partition then fills its sequences in order.  Only the last sequence of a partition can
need padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm.documents import read_documents, stored
from moodcast.llm.word_hashes import PUNCTUATION_APART, Words, text_slices, words_of

DIMENSIONS, BITS = 3, 16
# Words and punctuation whose token ids a worker remembers before it starts afresh.
KNOWN_PIECES = 3_000_000
# Documents whose token ids are held at once.
GROUP = 1024


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along a Hilbert curve of integer points, one row for each point.

    Coordinates must lie below 2 ** ``bits``.  Neighbouring positions are neighbouring points.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            flip = (axis >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


class PieceTokenizer:
    """Token ids of whole texts, from those of their words and punctuation.

    This is for tokenizers that ignore case and split at white space and between letters and
    punctuation.  A word then has the same ids wherever it stands.  It is tokenized once, and the
    ids are kept under its hash.  Texts that hold a special token's string are tokenized whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begins, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.sizes = np.zeros(0, np.int64)

    def _piece(self, piece: str) -> list[int]:
        if piece.isascii() and piece.isalpha():
            return [t.id for t in self.tokenizer.model.tokenize(piece.lower())]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _learn(self, words: Words, data: np.ndarray) -> None:
        new, first = np.unique(words.hashes, return_index=True)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, new), len(self.hashes) - 1)
            new, first = (x[self.hashes[at] != new] for x in (new, first))
        raw = data.tobytes()
        found = [self._piece(raw[a:b].decode()) for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        sizes = np.array([len(x) for x in found], np.int64)
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
        place = np.searchsorted(self.hashes, new)
        self.hashes, self.begins, self.sizes = (
            np.insert(old, place, more) for old, more in ((self.hashes, new), (self.begins, begins), (self.sizes, sizes))
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null has none."""
        for _, _, data, offsets in text_slices(texts):
            if len(self.hashes) > KNOWN_PIECES:
                self.forget()
            words = words_of(data, offsets, PUNCTUATION_APART)
            self._learn(words, data)
            at = np.searchsorted(self.hashes, words.hashes)
            sizes = self.sizes[at]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(self.begins[at] - ends[:-1], sizes) + np.arange(ends[-1])]
            raw = data.tobytes()
            special = [s for s in self.special if s in raw]
            for k, (a, b) in enumerate(zip(ends[words.offsets[:-1]], ends[words.offsets[1:]], strict=True)):
                text = raw[offsets[k] : offsets[k + 1]] if special else b""
                if any(s in text for s in special):
                    yield np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[a:b]


_TOKENIZERS: dict[int, PieceTokenizer] = {}


def _tokenizer(definition: str) -> PieceTokenizer:
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = PieceTokenizer(definition)
    return _TOKENIZERS[key]


def _curve_position(directions: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Where a document lies in the projected space, as integers of ``BITS`` bits."""
    mean = directions[ids % len(directions)].mean(axis=0)
    return np.clip((mean + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1)


def _tokenized(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(5).uniform(-1, 1, (1 << 14, DIMENSIONS)).astype(np.float32)
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for first in range(0, batch.num_rows, GROUP):
                part = batch.slice(first, GROUP)
                ids = [np.append(x, np.uint32(end_id)) for x in tokenizer.encode(part["text"])]
                keys = hilbert_keys(np.array([_curve_position(directions, x) for x in ids]))
                wide = max(int(x.max()) for x in ids) >= 1 << 16
                blobs = pa.array([(x if wide else x.astype("<u2")).tobytes() for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(keys), pa.array([len(x) for x in ids], pa.int64()), blobs],
                    names=["doc_id", "curve_key", "doc_tokens", "ids"],
                )

    return run


def _packed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = TaskContext.get().partitionId() * (1 << 40) * length
        for batch in batches:
            rows = []
            for doc, total, blob in zip(batch["doc_id"].to_pylist(), batch["doc_tokens"].to_pylist(), batch["ids"], strict=True):
                blob = blob.as_buffer()
                ids = np.frombuffer(blob, "<u2" if len(blob) == 2 * total else "<u4").astype("<u4")
                start = 0
                while start < total:
                    sequence, offset = divmod(filled, length)
                    size = min(length - offset, total - start)
                    rows.append((doc, start, size, ids[start : start + size].tobytes(), total, sequence, offset))
                    start, filled = start + size, filled + size
            if rows:
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut documents into pieces that fill sequences of ``length`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the driver can read; its tokenizer must
    split at white space.  ``end_id`` is added to each document.  Returns one row for each piece:
    ``doc_id``, ``start`` (the document's tokens before it), ``length``, ``ids`` (unsigned 32-bit
    little-endian integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    A null or empty text is only its ``end_id``.  Rows that share a ``doc_id``, or have none, are
    packed one by one.  Other columns are ignored, and no rows give no sequences.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    id_type = documents.schema["doc_id"].dataType.simpleString()
    tokens = stored(
        documents.select("doc_id", "text").mapInArrow(
            _tokenized(definition, end_id), f"doc_id {id_type}, curve_key long, doc_tokens long, ids binary"
        ),
        "tokens",
    )
    return (
        tokens.repartitionByRange("curve_key", "doc_id")
        .sortWithinPartitions("curve_key", "doc_id")
        .mapInArrow(
            _packed(length),
            f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into sequences of 2048 tokens, with a checksum for each piece."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, data_dir), tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
