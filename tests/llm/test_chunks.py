"""Test the array helpers and the memoizing encoder against plain Python reference implementations."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sectorwise.llm import tokenizer
from sectorwise.llm.chunks import Chunk, Words, iter_chunks
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids, tokenizer_path

TRICKY_FRAGMENTS = [
    *"×÷aZé ß\n\t'.,<|1 ̸́ 語😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]
TEXT_LISTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TRICKY_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXT_LISTS)
@example(EDGE_CASE_TEXTS)
def test_word_and_ngram_hashes_match_iff_values_match(texts):
    chunk = Chunk.of(pa.array(texts, pa.string()))
    words = Words.of(chunk, ~chunk.is_space())
    ngram_hashes, _, offsets = words.grams(3)
    doc_words = [re.findall("[^ \t-\r]+", text or "") for text in texts]
    ngrams = [
        [tuple(doc[i : i + 3]) for i in range(max(len(doc) - 2, bool(doc)))]
        for doc in doc_words
    ]
    assert (offsets[1:] - offsets[:-1]).tolist() == [len(doc) for doc in ngrams]
    for hashes, values in (
        (words.hashes.tolist(), sum(doc_words, [])),
        (ngram_hashes.tolist(), sum(ngrams, [])),
    ):
        assert len(hashes) == len(values)
        assert len(set(zip(hashes, values))) == len(set(hashes)) == len(set(values))


def test_iter_chunks_preserves_whole_texts():
    chunks = list(iter_chunks(pa.array(EDGE_CASE_TEXTS), 100))
    decoded = [
        bytes(chunk.data[a:b]).decode()
        for _, chunk in chunks
        for a, b in zip(chunk.offsets, chunk.offsets[1:])
    ]
    assert decoded == [text or "" for text in EDGE_CASE_TEXTS]
    assert all(len(chunk.data) <= 100 or len(chunk) == 1 for _, chunk in chunks)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segmented_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 5000)
    monkeypatch.setattr(tokenizer, "_SLOT_BITS", 5)
    encoder = tokenizer.Encoder(Path(tokenizer_path(name)).read_text("utf-8"))

    @settings(deadline=None, database=None, max_examples=400)
    @given(TEXT_LISTS)
    @example(EDGE_CASE_TEXTS)
    @example([" ".join(chr(code) * 2 for code in range(256))])
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(Chunk.of(pa.array(texts, pa.string())), 1)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            reference_token_ids(t, name) + [1] for t in texts
        ]

    assert_matches_reference()


def test_unrecognized_tokenizer_config_disables_segmentation():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    chunk = Chunk.of(pa.array(["one, two", "three four"]))
    assert tokenizer.Encoder(json.dumps(config)).segment_offsets(chunk).tolist() == [
        0,
        8,
        18,
    ]
