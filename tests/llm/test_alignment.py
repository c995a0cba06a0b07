"""Alignment against tokenising whole texts and comparing every pair of tokens."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brisa.llm import alignment
from tests.llm.conftest import SCHEMA

# Invented texts with spaces, line ends and signs in odd places.
ODD = ["a  b", " lead", "trail ", "trail  ", " ", "  ", "\n", "a \n b\n\n  c", "it's  we'll 's", "tab\t x", "a　b 　 c", "x\x1c y", "▁", "a ▁ b",
       "<|endoftext|> <s> </s><unk>", "1234567 89,0.5", "\U0001f600\U0001f600 ‍ é", "中文字符 和 空格", "a\x00b", "#" * 300, "ﬁ ½ Ⅷ", "\r\n x", "a  b", "\x85 x"]


def spans(pieces):
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment.byte_letters()
    documents, counts = [], Counter()
    for text in texts:
        a = b = links = groups = []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            a_pieces = [bytes(letters[x] for x in first.id_to_token(i)) for i in a]
            b_pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
            if not b"".join(a_pieces) == b"".join(b_pieces) == (" " + text).encode():
                a = b = []
        if a:
            a_spans, b_spans = spans(a_pieces), spans(b_pieces)
            links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]
            cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
            groups = [([i for i, (s, e) in zip(a, a_spans) if lo <= s < hi], [j for j, (s, e) in zip(b, b_spans) if lo <= s < hi]) for lo, hi in zip([0, *cuts], cuts)]
        documents.append((a, b, links, groups))
        counts.update(set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    out = []
    for a, b, links, groups in documents:
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        shared = sum(len(x) * len(y) for x, y in groups)
        worth = sum(counts[p] for p in links), sum(counts[p] == best[p[0]] for p in links)
        out.append((len(a), len(b), len(groups), len(links), shared, text, *worth))
    return out


@pytest.mark.parametrize("part_pairs", [50, 4_000_000])
def test_alignment_of_whole_texts(spark, odd_texts, part_pairs):
    texts = ODD + [t for t in odd_texts if len(t or "") < 6000]
    docs = spark.createDataFrame([(k, t, *[None] * 6) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    found = sorted(alignment.aligned(docs, alignment.read_tokenizers(), part_pairs=part_pairs).collect())
    for row, want, text in zip(found, plain(texts), texts):
        assert tuple(row)[1:] == want, repr(text)
    assert len(found) == len(texts)


def test_product_in_blocks(monkeypatch):
    monkeypatch.setattr(alignment, "PRODUCT_ENTRIES", 7)
    rng = np.random.default_rng(3)
    a, b = rng.random((9, 14)) < 0.3, rng.random((14, 6)) < 0.4
    sparse = lambda m: alignment.Sparse(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1], m.shape[1])
    rows, columns = (np.concatenate(x) for x in zip(*sparse(a).times(sparse(b))))
    assert list(zip(rows, columns)) == list(zip(*np.nonzero(a.astype(int) @ b)))
    assert (sparse(a).transposed().columns == np.nonzero(a.T)[1]).all()


def test_repeated_rows_and_no_documents(spark, odd_docs, no_docs):
    short = odd_docs.where("text is null or length(text) < 2000")
    found = alignment.aligned(short, alignment.read_tokenizers())
    assert found.count() == short.count()
    assert alignment.aligned(no_docs, alignment.read_tokenizers()).count() == 0
