"""Aligned tokens against a plain walk over both token sequences."""

import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(rows, paths):
    letters = token_alignment.byte_letters()
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    aligned, counts = [], Counter()
    for doc, text in rows:
        data = " ".encode() + (text or "").encode()
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        groups, links = [], []
        if text and b"".join(t for _, t in a) == data == b"".join(t for _, t in b):
            own, other, gap = [], [], 0  # gap: bytes of a beyond b
            while a or b or own:
                if own and other and not gap:
                    groups.append(f"{','.join(map(str, own))}|{','.join(map(str, other))}")
                    links.append((own[-1], other[-1]))
                    own, other = [], []
                elif gap > 0 or (a == [] and b):
                    other.append(b[0][0])
                    gap -= len(b.pop(0)[1])
                else:
                    own.append(a[0][0])
                    gap += len(a.pop(0)[1])
        n_a = sum(g.split("|")[0].count(",") + 1 for g in groups)
        n_b = sum(g.split("|")[1].count(",") + 1 for g in groups)
        aligned.append((doc, n_a, n_b, links, ";".join(groups)))
        counts.update(links)
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(top.get(b, 0), n)
    return counts, sorted((doc or -1, n_a, n_b, len(links), len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links), groups)
                          for doc, n_a, n_b, links, groups in aligned)


ROWS = [(1, "The quick brown foxes jumped."), (2, "The quick brown foxes jumped."), (3, None), (4, ""), (5, " "), (6, "x<|endoftext|>y <s> <0x41>"),
        (7, "a ▁ b"), (8, "Zwölf Boxkämpfer\n\n\tjagen 中文字 \U0001f600!"), (9, "word " * 30_000), (10, "0123456789" * 20), (10, "other"), (None, "The end"), (11, "no\0thing")]


def test_equals_a_plain_walk(spark, paths):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("key", "links", "groups", "copies")})
    files = token_alignment.TokenizerFiles.read(*paths)
    counts, want = expected(ROWS, paths)
    found = token_alignment.align_documents(docs, files)
    assert found.columns == ["doc_id", *token_alignment.MEASURES, "groups"]
    assert sorted((r[0] or -1, *r[1:]) for r in found.collect()) == want
    assert token_alignment.align_documents(docs.limit(0), files).count() == 0
    table = token_alignment.corresponding_tokens(docs, files).collect()
    assert {(r.a, r.b): r.links for r in table} == counts


def test_long_white_space(spark, paths):
    docs = spark.createDataFrame([(1, " " * 1_100_000 + "x")], "doc_id long, text string")
    found = token_alignment.align_documents(docs, token_alignment.TokenizerFiles.read(*paths), groups_as=lambda g: "").first()
    assert found.n_a == 1_100_001 and found.n_groups > 0
