"""End-to-end CLI tests that chain the corpus jobs through their outputs. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sectorwise.llm import cli
from tests.llm.support import reference_token_ids, random_prose

GOOD_TEXTS = {doc_id: random_prose(random.Random(doc_id), 80) for doc_id in range(20)}
JUNK_TEXTS = {doc_id: f"BUY {doc_id} $$$ " * 30 for doc_id in range(20, 30)}
TEXTS = {
    **GOOD_TEXTS,
    **JUNK_TEXTS,
    30: GOOD_TEXTS[0] + " Released under the MIT License.",
}


@pytest.fixture
def job(spark, tmp_path):
    """CLI runner that expands ``@name`` to a temp path and, given ``column``, returns output as ``{key: column}``."""
    tables = {
        "docs": [{"doc_id": doc_id, "text": text} for doc_id, text in TEXTS.items()],
        "one": [{"doc_id": 3, "item_id": 3, "text": GOOD_TEXTS[3]}],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id in GOOD_TEXTS)}
            for doc_id in range(30)
        ],
        "pages": [
            {
                "page_id": page_id,
                "url": "https://example.org/",
                "html": GOOD_TEXTS[0] * 3,
            }
            for page_id in (1, 2)
        ],
        "revisions": [
            {"doc_id": 1, "edits": [{"position": 0, "deleted": 40, "inserted": "new"}]}
        ],
    }
    corpus_rows = [
        {**row, "source": "web", "lang": "en", "n_chars": len(row["text"])}
        for row in tables["docs"]
    ]
    tables |= {
        "corpus": corpus_rows,
        "copy": [{**corpus_rows[0], "text": "changed"}, *corpus_rows[1:]],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / name)

    def run(
        command: str, column: str | None = None, key: str = "doc_id"
    ) -> dict | None:
        argv = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        cli.main(argv)
        output_path = cli.build_parser().parse_args(argv).output
        return column and {
            row[key]: row[column] for row in pq.read_table(output_path).to_pylist()
        }

    return run


def test_archive_round_trips_and_rejects_existing_output(job):
    job("archive @pages @crawl")
    payloads = job("extract @crawl @records", "payload", "page_id")
    assert payloads[1] == payloads[2] == (GOOD_TEXTS[0] * 3).encode()
    with pytest.raises(FileExistsError):
        job("archive @pages @crawl")


def test_chains_quality_deduplication_and_decontamination_filters(job):
    job("fit-quality @docs @labels @rules.json")
    assert job("score-quality @rules.json @docs @good --filter", "text").keys() == {
        *GOOD_TEXTS,
        30,
    }
    assert job("find-copies @good @distinct --filter", "text") == GOOD_TEXTS
    assert job(
        "find-leaks @distinct @one @clean --filter", "text"
    ).keys() == GOOD_TEXTS.keys() - {3}


def test_annotates_documents_and_reuses_saved_fingerprint_ranks(job):
    assert job("scan-licenses @docs @licenses", "licenses")[30] == ["MIT"]
    bits_per_byte = job(
        "score-language @docs @scores --learn-where doc_id<10 --depth 1",
        "bits_per_byte",
    )
    assert max(map(bits_per_byte.get, GOOD_TEXTS)) < min(
        map(bits_per_byte.get, JUNK_TEXTS)
    )
    digests = job("fingerprint @docs @digests --ranks @ranks.json", "fingerprint")
    assert job("fingerprint @one @later --ranks @ranks.json", "fingerprint") == {
        3: digests[3]
    }


def test_counts_edits_packs_and_searches_tokens(job):
    token_ids = {doc_id: reference_token_ids(text) for doc_id, text in TEXTS.items()}
    job("count-tokens @docs @trees")
    assert job("apply-edits @trees @revisions @edited", "n_tokens")[1] == len(
        reference_token_ids("new" + GOOD_TEXTS[1][40:])
    )
    sequence_lengths = job(
        "pack @docs @packed --size 256", "n_tokens", "sequence_id"
    ).values()
    assert max(sequence_lengths) == 256 and sum(sequence_lengths) == sum(
        len(ids) + 1 for ids in token_ids.values()
    )
    job("write-shards @docs @shards --end-id 49407")
    assert job("find-tokens @shards @ends 49407", "offset") == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }


def test_removes_duplicate_spans_resamples_and_verifies_corpus(job, capsys):
    assert (
        job("remove-repeats @docs @trimmed", "text")[30]
        == " Released under the MIT License."
    )
    assert len(job("resample @trimmed @one @sample --share 1/3 --filter", "text")) == 10
    job("seal @corpus @manifest --fanout 2")
    assert job("prove @manifest @proofs 3", "root") == {
        3: capsys.readouterr().out.strip()
    }
    assert job("verify @manifest @copy @audit", "verified") == {
        doc_id: doc_id > 0 for doc_id in TEXTS
    }
