"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A text is cut into pieces by a split pattern; each distinct piece is encoded
once per worker. Pieces of similar length form one padded matrix of token ids.
In each round every row merges its leftmost pair of lowest rank, until no pair
of a row is in the vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.staging import hex_sha256, text_slices
from ledgerline.sources import tables

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_MERGE = np.int32(2**31 - 1)
LONG_PIECE = 256  # bytes; longer pieces are encoded one by one
CACHE_BYTES = 100_000_000  # of pieces that a worker remembers; the cache starts anew beyond it
CACHE_ENTRY = 170  # bytes that a piece takes beside its own characters and ids
CUT_CHARS = 1_000_000  # of text that is cut into pieces at a time, or one longer text: they take many times its size
MERGED_PIECES = 10_000  # that form one matrix at most


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens) if token}
        found = [(ids[t[:k]], ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t))
                 if t[:k] in ids and t[k:] in ids]
        left, right, merged = (np.array(x, np.int64) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        self.bits = max(4, int(len(found) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_MERGE, np.int32)
        keys = left << 32 | right
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]  # of several for one slot, the last stays
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, NO_MERGE where there is none (or an id is negative)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._slots(keys)
        stored = self.keys[slots]
        out = np.where(stored == keys, self.merged[slots], NO_MERGE)
        out[(left < 0) | (right < 0)] = NO_MERGE
        open_ = np.nonzero((stored != keys) & (stored >= 0) & (left >= 0) & (right >= 0))
        keys, slots = keys[open_], slots[open_]
        while len(keys):
            slots = (slots + 1) & (len(self.keys) - 1)
            stored = self.keys[slots]
            hit = stored == keys
            out[tuple(axis[hit] for axis in open_)] = self.merged[slots[hit]]
            going = ~hit & (stored >= 0)
            open_, keys, slots = tuple(axis[going] for axis in open_), keys[going], slots[going]
        return out


class BytePairEncoder:
    """Encodes and decodes with one vocabulary; keeps the pieces it has seen."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.whole = {token: i for i, token in enumerate(tokens) if token}
        self.pairs = PairTable(tokens)
        self.byte_ids = np.array([self.whole.get(bytes([b]), -1) for b in range(256)], np.int32)
        if (self.byte_ids < 0).any():
            raise ValueError("the vocabulary lacks some single bytes")
        self.split = regex.compile(SPLIT_PATTERN)
        self.seen: dict[str, bytes] = {}
        self.seen_bytes = 0

    def forget(self) -> None:
        """Free the memory of the pieces seen so far."""
        self.seen, self.seen_bytes = {}, 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as int32 bytes."""
        out: list[bytes] = []
        while (start := len(out)) < len(texts):
            end, chars = start + 1, len(texts[start])
            while end < len(texts) and chars + len(texts[end]) <= CUT_CHARS:
                chars += len(texts[end])
                end += 1
            out += self._encode_together(texts[start:end])
        return out

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        pieces = [self.split.findall(text) for text in texts]
        if self.seen_bytes > CACHE_BYTES:
            self.forget()
        new = list(set().union(*pieces).difference(self.seen))
        ids = self._encode_pieces([p.encode() for p in new])
        self.seen.update(zip(new, ids))
        self.seen_bytes += sum(map(len, new)) + sum(map(len, ids)) + CACHE_ENTRY * len(new)
        return [b"".join(map(self.seen.__getitem__, p)) for p in pieces]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.whole:
                out[i] = np.int32(self.whole[piece]).tobytes()
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(self.byte_ids[np.frombuffer(piece, np.uint8)]).tobytes()
            else:
                buckets.setdefault((len(piece) + 3) // 4 * 4, []).append(i)
        for width, members in buckets.items():
            for at in range(0, len(members), MERGED_PIECES):
                part = members[at:at + MERGED_PIECES]
                for i, ids in zip(part, self._merge_rows([pieces[i] for i in part], width)):
                    out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        ids = np.where(columns < lengths[:, None], self.byte_ids[padded], np.int32(-1))
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(pieces))  # those of ``done`` that still merge
        done: list[bytes] = [b""] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            ended = best == NO_MERGE
            if ended.any():
                for row, own in zip(rows[ended], ids[ended]):
                    done[row] = own[own >= 0].tobytes()
                going = ~ended
                rows, ids, ranks, at, best = rows[going], ids[going], ranks[going], at[going], best[going]
                if not len(rows):
                    break
            line = np.arange(len(rows))
            ids[line, at] = best
            # Close the gap that the right half of each merged pair leaves.
            width = ids.shape[1]
            source = np.minimum(columns[:width] + (columns[:width] > at[:, None]), width - 1)
            ids = np.take_along_axis(ids, source, axis=1)
            ids[:, -1] = -1
            ranks = np.take_along_axis(ranks, source[:, :-1].clip(max=width - 2), axis=1)
            ranks[:, -1] = NO_MERGE
            ranks[line, np.minimum(at, width - 2)] = self.pairs.lookup(ids[line, at], ids[line, np.minimum(at + 1, width - 1)])
            inner = at > 0
            ranks[line[inner], at[inner] - 1] = self.pairs.lookup(ids[line[inner], at[inner] - 1], ids[line[inner], at[inner]])
        return done

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long piece: a round merges every occurrence of the lowest pair, left
        to right, which gives the same ids as one merge at a time."""
        while len(ids) > 1:
            ranks = self.pairs.lookup(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_MERGE:
                break
            at = np.nonzero(ranks == best)[0]
            run = np.arange(len(at)) - np.maximum.accumulate(
                np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[run % 2 == 0]  # of overlapping pairs, every other one
            ids = ids.copy()
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids


_ENCODERS: dict[int, BytePairEncoder] = {}  # one per broadcast vocabulary in a Python worker


def _encoder(shared) -> BytePairEncoder:
    key = hash(tuple(shared.value[:512])) ^ len(shared.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = BytePairEncoder(shared.value)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``, its token ids as an array of int.

    A null or empty text has no tokens. All other columns and rows, repeated
    ones included, pass through; a column already named ``ids`` is replaced."""
    docs = docs.drop(ids) if ids != text else docs
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    fields = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch, texts in text_slices(batches, text):
            encoded = encoder.encode(texts)
            offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(encoded), np.int32))
            column = pa.ListArray.from_arrays(pa.array(offsets), values)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), column],
                                             names=[*(f.name for f in fields), ids])
        encoder.forget()  # the worker may go on to other work

    return docs.mapInArrow(run, schema)


def _joined_tokens(table: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    """The bytes of each list of ids. Those of all lists lie end to end, so only the places between them are looked for."""
    flat = ids.flatten()
    if flat.null_count:
        raise ValueError("a token id is null")
    found = table.take(flat)
    ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
    places = np.cumsum(np.append(0, pc.binary_length(found).to_numpy()))[ends].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(places), found.buffers()[2] or pa.py_buffer(b"")])


def decode_documents(docs: DataFrame, tokens: list[bytes], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the bytes that the array of token ids in ``ids`` stands for.

    A null array gives no bytes; an id that is null or outside the vocabulary is an error."""
    docs = docs.drop(decoded)
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    schema = T.StructType([*docs.schema.fields, T.StructField(decoded, T.BinaryType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.binary())
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                yield pa.RecordBatch.from_arrays([*batch.columns, _joined_tokens(table, batch.column(ids))],
                                                 names=[*batch.schema.names, decoded])

    return docs.mapInArrow(run, schema)


def tokenised_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    ``ranks_path`` defaults to the English rank file in the folder TOKENIZER_DIR names."""
    tokens = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = tables.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = decode_documents(encode_documents(docs, tokens), tokens)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        hex_sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
