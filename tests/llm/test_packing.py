"""Packing: an exact round trip to the tokenizer's own ids, and little padding."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from brisa.llm import packing


@pytest.mark.parametrize("length,windows", [(2048, 64), (64, 3)])
def test_round_trip(odd_docs, length, windows):
    definition = packing.read_tokenizer()
    rows = packing.packed(odd_docs, definition, length, windows).collect()
    model = Tokenizer.from_str(definition)
    expected = sorted([*model.encode(r.text or "", add_special_tokens=False).ids, 1] for r in odd_docs.collect())
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, len(r.ids)))
    found = []
    for pieces in docs.values():
        by_start = defaultdict(list)
        for r in pieces:
            by_start[r.start].append(r)
        while by_start[0]:  # rows that share an id are packed each
            first = next(r for r in by_start[0])
            ids = []
            while len(ids) < first.doc_tokens:
                part = next(r for r in by_start[len(ids)] if r.doc_tokens == first.doc_tokens)
                by_start[len(ids)].remove(part)
                ids += part.ids
            found.append(ids)
    assert sorted(found) == expected
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [0, *np.cumsum([p[1] for p in parts])[:-1]] and sum(p[1] for p in parts) <= length


def test_no_documents(no_docs):
    assert packing.packed(no_docs, packing.read_tokenizer()).count() == 0


def test_little_padding(spark):
    docs = spark.range(800).selectExpr("id as doc_id", "repeat('word ', cast(id * 37 % 900 as int)) as text").coalesce(1)
    rows = packing.packed(docs, packing.read_tokenizer()).selectExpr("size(ids) as n", "sequence_id").collect()
    used, sequences = sum(r.n for r in rows), len({r.sequence_id for r in rows})
    assert used > 0.98 * (sequences - 1) * packing.LENGTH
