"""Token ids of a corpus as binary blocks, with Elias-Fano coded document boundaries.

A stored corpus is a folder of Parquet files. One row is a block of neighbouring documents: their
token ids, one after the other, as little-endian integers of two or four bytes, and the end of each
document as an Elias-Fano code. Finding a document needs no 64-bit offset table. Blocks are bounded,
written by Spark's own commit protocol, and numbered in the order of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditmart.llm.elias_fano import EliasFano
from creditmart.llm.words import text_slices

BLOCK_TOKENS = 1 << 22
_CACHED_WORDS = 1_000_000
#: ASCII punctuation, but for the sign that ends a special token.
_TAIL = b"!\"#$%&'()*+,-./:;<=?@[\\]^_`{|}~"
_CODE = "count long, low_bits int, low binary, high binary, samples binary"


class WordEncoder:
    """Encodes texts word by word with a lower-casing BPE tokenizer that drops white space.

    Tokens of such a tokenizer never reach across white space, so a text's ids are those of its
    words. Words repeat, so their ids are cached. Plain Latin letters, with or without punctuation
    after them, go straight to the tokenizer's BPE model; all else takes its whole path.
    """

    def __init__(self, tokenizer_json: str, width: np.dtype):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenize = self.tokenizer.model.tokenize
        #: Every id as it is stored.
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.code = [k.to_bytes(width.itemsize, "little") for k in range(size)]
        self.ids: dict[bytes, bytes] = {}
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in printable]
        # Byte-level BPE spells bytes as characters: printable ones as themselves, others from 256.
        self.spelling = {byte: byte for byte in printable} | {byte: 256 + k for k, byte in enumerate(others)}

    def _word(self, word: bytes) -> bytes:
        stem = word.rstrip(_TAIL)
        text = stem.decode()
        if not text[-1:].lower()[-1:].isalnum():  # a letter can get a mark when lower-cased
            return self._whole(word.decode())
        if len(stem) < len(word):
            # Punctuation after a letter or digit is a piece of its own.
            tail = word[len(stem) :]
            return (self.ids.get(stem) or self._add(stem)) + (self.ids.get(tail) or self._add(tail))
        if not text.isalpha() or not (text.isascii() or max(text) < "Ā"):
            return self._whole(text)
        spelt = text.lower()
        if not text.isascii():
            spelt = spelt.encode().decode("latin-1").translate(self.spelling)
        code = self.code
        return b"".join([code[token.id] for token in self.tokenize(spelt)])

    def _whole(self, text: str) -> bytes:
        return b"".join([self.code[k] for k in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def _add(self, word: bytes) -> bytes:
        if len(self.ids) >= _CACHED_WORDS:
            self.ids.clear()
        found = self._word(word)
        self.ids[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        get, add = self.ids.get, self._add
        data = (text or "").encode()
        if b"<|" not in data:  # the tokenizer knows its special tokens by their exact case
            data = data.lower()
        return b"".join([get(word) or add(word) for word in data.split()])


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer_json: str, width: np.dtype) -> WordEncoder:
    """The encoder of this Python process, so that tasks profit from words met by earlier ones."""
    return WordEncoder(tokenizer_json, width)


def _id_width(tokenizer_json: str) -> np.dtype:
    size = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)
    return np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, order: Sequence[Column | str] = ("doc_id",)
) -> None:
    """Encode every text, append ``end_id``, and store the ids at ``path`` in ascending ``order``.

    ``docs`` needs ``doc_id`` and ``text``; other columns matter only if ``order`` names them.
    ``tokenizer_json`` is the content of a tokenizer file for a lower-casing BPE tokenizer that
    drops white space. NULL and empty texts are stored as ``end_id`` alone. NULL keys come first and
    equal ones lie next to each other; repeated rows are all stored. An empty table stores an empty
    folder that reads back as no documents.
    """
    width = _id_width(tokenizer_json)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], width).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _worker_encoder(shared.value, width), TaskContext.get().partitionId(), 0
        ids, sizes, names = [], [], []

        def block() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum(sizes))
            code = [ends.count, ends.low_bits, ends.low, ends.high, ends.samples]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.array([sum(sizes)], pa.int64()),
                    pa.array([width.itemsize], pa.int32()),
                    pa.array([b"".join(ids)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), pa.array(names, id_kind)),
                    *(pa.array([x], kind) for x, kind in zip(code, code_kinds, strict=True)),
                ],
                columns,
            )

        code_kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        columns = ["part", "block", "n_tokens", "id_bytes", "ids", "doc_ids", *(x.split()[0] for x in _CODE.split(", "))]
        for batch in text_slices(batches):
            id_kind = batch.column("doc_id").type
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids.append(encoder.encode(text) + end)
                sizes.append(len(ids[-1]) // width.itemsize)
                names.append(name)
            if sum(sizes) >= BLOCK_TOKENS:
                yield block()
                ids, sizes, names, number = [], [], [], number + 1
        if names:
            yield block()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    order = [F.col(x) if isinstance(x, str) else x for x in order]
    keys = [f"_order{k}" for k in range(len(order))]
    (
        docs.select("doc_id", "text", *(x.alias(key) for x, key in zip(order, keys, strict=True)))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("doc_id", "text")
        .mapInArrow(
            encode,
            f"part int, block int, n_tokens long, id_bytes int, ids binary, doc_ids array<{id_type}>, {_CODE}",
        )
        .write.option("compression", "zstd")
        .parquet(path)
    )


def _documents(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a block, and where its documents begin and end."""
    ends = EliasFano(*(row[name] for name in ("count", "low_bits", "low", "high", "samples"))).decode()
    return np.frombuffer(row["ids"], f"<u{row['id_bytes']}"), np.concatenate([[0], ends])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document, from the files alone.

    Returns ``doc_id``, ``start`` (ids stored before it), ``n_tokens`` and ``ids_crc32`` (of its ids
    as little-endian unsigned 32-bit integers).
    """
    blocks = spark.read.parquet(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                ids, bounds = _documents(row.to_pylist()[0] | {"doc_ids": None})
                ids = ids.astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(row.column("part").to_numpy(), n)),
                        pa.array(np.repeat(row.column("block").to_numpy(), n)),
                        row.column("doc_ids").flatten(),
                        pa.array(bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "block", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    documents = blocks.mapInArrow(
        read, f"part int, block int, doc_id {id_type}, at long, n_tokens long, ids_crc32 long"
    )
    # Ids before a block: those of earlier parts, then those of earlier blocks of its part.
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    inner = blocks.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_start"))
    return documents.join(inner.join(parts, "part"), ["part", "block"]).select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_document_ids(row: dict, index: int) -> np.ndarray:
    """Token ids of one document of a block row, found with two lookups in the boundary code."""
    ends = EliasFano(*(row[name] for name in ("count", "low_bits", "low", "high", "samples")))
    start = ends.select(index - 1) if index else 0
    return np.frombuffer(row["ids"], f"<u{row['id_bytes']}")[start : ends.select(index)]
