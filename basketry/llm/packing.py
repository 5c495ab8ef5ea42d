"""Packing of tokenised documents into training sequences of a fixed length.

Documents are dealt out at random over the partitions, and each task packs its documents in groups of
``GROUP_DOCUMENTS``: a document's tokens are cut into full sequences and a remainder, and the
remainders of a group go into bins by first-fit decreasing. A tournament tree over the free room of the
bins finds the first bin that holds a remainder in logarithmic time. Groups are independent, so the
text is shuffled once and memory stays bounded whatever the number of documents.

A null text counts as empty. Every document ends with ``end_id``, so even an empty one has a piece.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.words import WordTable
from basketry.session import shuffle_partitions

SEQUENCE_TOKENS = 2048
#: Documents packed together; larger groups leave less padding and hold more tokens in memory.
GROUP_DOCUMENTS = 4096
#: Most token bytes held by a task before it packs what it has, also for groups of long documents.
GROUP_BYTES = 48 << 20

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_bytes binary"
_ENCODERS: dict[str, WordTable] = {}


class BinTree:
    """Free room of equal bins in a tournament tree; every inner node holds the larger room below it."""

    def __init__(self, bins: int, room: int):
        self._leaves = 1 << max(0, (bins - 1).bit_length())
        self._room = [room] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin with enough room and return that bin's number."""
        room, node = self._room, 1
        while node < self._leaves:
            node *= 2
            if room[node] < size:
                node += 1
        found = node - self._leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def first_fit_decreasing(sizes: list[int], room: int) -> list[int]:
    """Bin number of every size, none above ``room``; bins are numbered from 0 without gaps."""
    tree, bins = BinTree(max(1, len(sizes)), room), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bins[i] = tree.place(sizes[i])
    return bins


def _byte_letters() -> dict[str, int]:
    """Letter -> byte of byte-level vocabularies: printable Latin-1 stands for itself, the rest follows from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _merger(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """The merges of a vocabulary with word ends; in the word to encode, a line feed marks its end.

    Ids are in the order of the merges, and those of a last letter come before all others.
    """
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token.removesuffix("</w>")) + b"\n" * token.endswith("</w>"): i
             for token, i in vocabulary.items() if not token.startswith("<|")}
    return tiktoken.Encoding("words", pat_str=r"\S+\n|\S+|\s+", mergeable_ranks=ranks, special_tokens={})


def _encoder(path: str) -> WordTable:
    """Word -> token ids (little-endian, 4 bytes each) of the vocabulary in ``path``.

    The vocabulary never joins tokens over white space, so a text's ids are those of its words.
    """
    if path not in _ENCODERS:
        tokenizer = Tokenizer.from_file(path)
        clean, merge = tokenizer.normalizer.normalize_str, _merger(tokenizer.get_vocab()).encode_ordinary

        def encode(word: bytes) -> bytes:
            # A final full stop or comma after an ASCII letter is a token of its own.
            if word[-1] in b".," and word[-2:-1].isalpha():
                return table[word[:-1]] + table[word[-1:]]
            letters = word.decode("utf-8", "replace")
            cleaned = letters if word.isascii() and word.islower() else clean(letters)
            if cleaned.isalpha():  # one word for the merges; all else is split up first
                return array("I", merge(cleaned + "\n")).tobytes()
            return array("I", tokenizer.encode(letters, add_special_tokens=False).ids).tobytes()

        table = _ENCODERS[path] = WordTable(encode)
    return _ENCODERS[path]


def token_bytes(text: bytes | None, table: WordTable, end_id: int) -> bytes:
    """All token ids of a text, the end included, as little-endian unsigned 32-bit integers."""
    text = text or b""
    # The vocabulary ignores case, but marks such as <|endoftext|> are tokens in lower case only.
    words = text.split() if b"<|" in text else text.lower().split()
    return b"".join(map(table.__getitem__, words)) + end_id.to_bytes(4, "little")


def _pack(batches: Iterator[pa.RecordBatch], path: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    table, next_id, docs, held = _encoder(path), TaskContext.get().partitionId() << 40, [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            docs.append((doc_id, token_bytes(text.as_py(), table, end_id)))
            held += len(docs[-1][1])
            if len(docs) >= GROUP_DOCUMENTS or held >= GROUP_BYTES:
                batch_out, next_id = _pack_group(docs, length, next_id)
                yield batch_out
                docs, held = [], 0
    if docs:
        yield _pack_group(docs, length, next_id)[0]


def _pack_group(docs: list[tuple[int, bytes]], length: int, next_id: int) -> tuple[pa.RecordBatch, int]:
    pieces, rests = [], []
    for doc_id, ids in docs:
        n = len(ids) // 4
        for start in range(0, n - n % length, length):
            pieces.append((doc_id, start, length, n, next_id, 0, ids[4 * start:4 * (start + length)]))
            next_id += 1
        if n % length:
            rests.append((doc_id, n - n % length, n % length, n, ids[4 * (n - n % length):]))
    bins = first_fit_decreasing([r[2] for r in rests], length)
    filled = [0] * (max(bins, default=-1) + 1)
    for (doc_id, start, size, n, ids), k in zip(rests, bins, strict=True):
        pieces.append((doc_id, start, size, n, next_id + k, filled[k], ids))
        filled[k] += size
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_bytes"]
    columns = [pa.array(c, pa.binary() if i == 6 else pa.int64()) for i, c in enumerate(zip(*pieces, strict=True))]
    return pa.record_batch(columns, names=names), next_id + len(filled)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in sequences of at most ``length`` tokens, one row per piece.

    Columns: doc_id; start (tokens of the document before the piece); length; doc_tokens (of the whole
    document with its end); sequence_id; offset (of the piece in its sequence, without gaps);
    token_bytes (the piece's ids as little-endian unsigned 32-bit integers). ``vocabulary`` is the
    path of a word-level BPE file that every executor can open.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    # Dealing out whole rows in turn spreads sources, lengths and repeated documents evenly; the order
    # inside a partition is fixed, so a task that runs again packs the same sequences.
    dealt = texts.repartition(shuffle_partitions(docs.sparkSession)).sortWithinPartitions(F.xxhash64("doc_id", "text"), "doc_id")
    return dealt.mapInArrow(lambda batches: _pack(batches, vocabulary, end_id, length), _PIECES)


def word_vocabulary() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Packed pieces of the whole documents table, with a CRC-32 of each piece's ids in place of the ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), word_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
