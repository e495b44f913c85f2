"""Cross-tokenizer alignment: which tokens of one tokenizer stand where those of another do.

Texts are deduplicated first: a shuffle by full text leaves each distinct one once, with the
number of its copies. It is then encoded by a byte-level BPE and by a SentencePiece model,
and the two token sequences are cut wherever both have a token that ends. Two tokens that
end together are a link. How often the whole corpus links a pair of ids, copies counted,
tells which token of the first tokenizer each token of the second corresponds to.

Of two tokens that end at the same byte, one is a suffix of the other. So the vocabularies
alone bound the pairs that can occur, to some hundred thousand, whatever the corpus."""

from __future__ import annotations

import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.bpe import SPLIT_PATTERN
from ledgerline.llm.staging import stage, text_slices
from ledgerline.sources import tables

LONG_TEXT = 500_000  # characters; longer texts may hold more white space in a row than tiktoken can split
SLICE_BYTES = 1_000_000  # of text aligned at a time, or one longer text; its tokens take some hundred times as much memory
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for
    themselves, the others by the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


@dataclass
class TokenizerFiles:
    """A byte-level BPE in the format of the library ``tokenizers``, and a SentencePiece model."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, byte_level_path: str, pieces_path: str) -> TokenizerFiles:
        with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
            return cls(a.read(), b.read())


class Vocabularies:
    """Bytes of every token of both tokenizers, and the pairs of ids that can be linked."""

    def __init__(self, files: TokenizerFiles):
        whole, letters = json.loads(files.byte_level), byte_letters()
        special = {t["id"] for t in whole["added_tokens"]}
        known = whole["model"]["vocab"]
        self.a = [b""] * (max(known.values()) + 1)
        for text, i in known.items():
            if i not in special:
                self.a[i] = bytes(letters[c] for c in text)
        merged = [known["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in whole["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level vocabulary must list its tokens in the order of their merges")
        model = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                  else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]

    def pairs(self) -> np.ndarray:
        """Keys (id of a * tokens of b + id of b), in order, of all pairs in which one token ends with the other."""
        by_bytes: list[dict[bytes, list[int]]] = [defaultdict(list), defaultdict(list)]
        for ids, tokens in zip(by_bytes, (self.a, self.b)):
            for i, token in enumerate(tokens):
                ids[token].append(i)
        size = len(self.b)
        found = {i * size + j for i, token in enumerate(self.a) for k in range(len(token)) for j in by_bytes[1].get(token[k:], ())}
        found |= {i * size + j for j, token in enumerate(self.b) for k in range(1, len(token)) for i in by_bytes[0].get(token[k:], ())}
        return np.array(sorted(found), np.int64)


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, files: TokenizerFiles, pairs: np.ndarray):
        vocabularies = Vocabularies(files)
        self.pairs, self.a, self.b = pairs, vocabularies.a, vocabularies.b
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(self.a) if t})
        self.slow = Tokenizer.from_str(files.byte_level)
        self.slow.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (self.a, self.b)]
        most = max(len(self.a), len(self.b))
        self.digits = np.array([str(i).encode() for i in range(most)], f"S{len(str(most - 1))}").view(np.uint8).reshape(most, -1)

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers, or None if the text can't be had back from them."""
        spaced = " " + text
        ids = self.fast.encode_ordinary(spaced) if len(text) < LONG_TEXT else self.slow.encode(spaced, add_special_tokens=False).ids
        pieces = self.pieces.encode(text)
        data = spaced.encode()
        if b"".join(map(self.a.__getitem__, ids)) != data or b"".join(map(self.b.__getitem__, pieces)) != data:
            return None
        return np.array(ids, np.int64), np.array(pieces, np.int64)

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[bytes]]:
        """For each text its numbers of tokens of both kinds, its links as places in ``pairs``, and
        its groups as text: ids of one kind, ``|``, ids of the other, with ``;`` between groups."""
        coded = [self._encode(t) if t else None for t in texts]
        counts = np.array([[len(x) for x in c] if c else [0, 0] for c in coded], np.int64).reshape(-1, 2)
        used = [c for c in coded if c]
        if not used:
            return counts, [np.zeros(0, np.int32)] * len(texts), [b""] * len(texts)
        a, b = (np.concatenate(x) for x in zip(*used))
        # All texts in one row; their ends are ends of both kinds of tokens, so no group spans two of them.
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.lengths, (a, b))]
        marks = np.zeros((2, ends[0][-1] + 1), bool)
        marks[0, ends[0]] = marks[1, ends[1]] = True
        last_a, last_b = marks[1][ends[0]], marks[0][ends[1]]  # tokens that end a group
        cut_a, cut_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        links = np.searchsorted(self.pairs, a[cut_a] * len(self.b) + b[cut_b]).astype(np.int32)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        place_a = np.arange(len(a)) + np.concatenate(([0], cut_b + 1))[group_a]
        place_b = np.arange(len(b)) + (cut_a + 1)[group_b]
        line = np.zeros((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        line[place_a, :-1], line[place_b, :-1] = self.digits[a], self.digits[b]
        line[place_a, -1], line[place_b, -1] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
        written = np.concatenate(([0], np.cumsum((line != 0).sum(axis=1))))
        line = line.ravel()
        groups = line[line != 0].tobytes()
        upto = np.cumsum(counts, axis=0)
        text_ends = written[upto.sum(axis=1)]
        link_ends = np.concatenate(([0], np.cumsum(last_a)))[upto[:, 0]]
        return (counts, np.split(links, link_ends[:-1]),
                [groups[s:max(s, e - 1)] for s, e in zip([0, *text_ends[:-1].tolist()], text_ends.tolist())])


_ALIGNERS: dict[str, Aligner] = {}  # the one in use, in a Python worker


def _aligner(shared) -> Aligner:
    files, pairs = shared.value
    name = hashlib.sha256(files.byte_level.encode() + files.pieces).hexdigest()
    if name not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[name] = Aligner(files, pairs)
    return _ALIGNERS[name]


def align_distinct(docs: DataFrame, files: TokenizerFiles, pairs: np.ndarray, text: str = "text",
                   groups_as: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """A row for each distinct text that isn't empty: ``key`` (its SHA-256), ``copies``, ``n_a``, ``n_b``,
    ``groups`` and ``links`` (places in ``pairs``)."""
    distinct = docs.select(F.col(text).alias("text")).filter("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    shared = docs.sparkSession.sparkContext.broadcast((files, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch, texts in text_slices(batches, "text", SLICE_BYTES):
            aligner = aligner or _aligner(shared)
            counts, links, groups = aligner.align(texts)
            offsets = np.cumsum([0, *map(len, links)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("copies"), pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array([groups_as(g) if g else "" for g in groups]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(links)))], names=["key", "copies", "n_a", "n_b", "groups", "links"])

    return distinct.select("text", "copies", text_key("text").alias("key")).mapInArrow(
        run, "key binary, copies long, n_a long, n_b long, groups string, links array<int>")


def text_key(text: str):
    return F.unhex(F.sha2(text, 256))


def count_links(aligned: DataFrame, pairs: np.ndarray) -> np.ndarray:
    """How many links of all copies each pair has. A task sends one number for each pair that it meets."""
    size = len(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            links = batch.column("links")
            np.add.at(total, links.flatten().to_numpy(), np.repeat(batch.column("copies").to_numpy(), links.value_lengths().to_numpy()))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": met, "n": total[met]})

    found = aligned.select("copies", "links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return counts


def best_pairs(counts: np.ndarray, pairs: np.ndarray, tokens_b: int) -> np.ndarray:
    """True for pairs that no other pair with the same second id outnumbers."""
    best = np.zeros(tokens_b, np.int64)
    np.maximum.at(best, pairs % tokens_b, counts)
    return (counts > 0) & (counts == best[pairs % tokens_b])


def align_documents(docs: DataFrame, files: TokenizerFiles, doc_id: str = "doc_id", text: str = "text",
                    groups_as: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """One row per row of ``docs``: its id, its numbers of tokens (``n_a``, ``n_b``), groups and links, the
    links whose pair is the most frequent one of its second id (``n_best``, ties included), the sum of
    all links' counts over the corpus, and ``groups`` as text, or what ``groups_as`` makes of it.

    Texts that are null, empty, or changed by a tokenizer have no tokens: zeros and ''. Repeated rows
    count, and are returned, each time. An empty table gives none."""
    vocabularies = Vocabularies(files)
    pairs = vocabularies.pairs()
    aligned = stage(align_distinct(docs, files, pairs, text, groups_as), "aligned-texts")
    counts = count_links(aligned, pairs)
    shared = docs.sparkSession.sparkContext.broadcast((counts, best_pairs(counts, pairs, len(vocabularies.b))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, best = shared.value
        for batch in batches:
            links = batch.column("links")
            own, sizes = links.flatten().to_numpy(), links.value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            n_best, total = (np.diff(np.concatenate(([0], np.cumsum(x[own], dtype=np.int64)))[ends], prepend=0) for x in (best, count))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "n_a", "n_b")), *map(pa.array, (sizes.astype(np.int64), n_best, total)), batch.column("groups")],
                                             names=["key", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups"])

    measures = aligned.drop("copies").mapInArrow(run, "key binary, n_a long, n_b long, n_links long, n_best long, count_sum long, groups string") \
        .withColumn("n_groups", F.col("n_links"))  # the last tokens of a group are its link
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("key"))
    return rows.join(measures, "key", "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES), F.coalesce("groups", F.lit("")).alias("groups"))


def corresponding_tokens(docs: DataFrame, files: TokenizerFiles, text: str = "text") -> DataFrame:
    """The corpus's table of correspondence: ids ``a`` and ``b``, how many ``links`` join them, and
    whether the pair is the ``best`` of b."""
    vocabularies = Vocabularies(files)
    pairs, size = vocabularies.pairs(), len(vocabularies.b)
    counts = count_links(align_distinct(docs, files, pairs, text, lambda groups: ""), pairs)
    met, best = np.flatnonzero(counts), best_pairs(counts, pairs, size)
    return docs.sparkSession.createDataFrame(pa.table({"a": pairs[met] // size, "b": pairs[met] % size, "links": counts[met], "best": best[met]}))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of an English byte-level BPE and of a SentencePiece model align in every document.

    ``tokenizer_dir`` holds both files and defaults to the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = TokenizerFiles.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    docs = tables.read_table(spark, tables_dir, "documents")
    return align_documents(docs, files, groups_as=lambda groups: hashlib.sha256(groups).hexdigest()).withColumnRenamed("groups", "groups_sha256")
