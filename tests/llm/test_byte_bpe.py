from __future__ import annotations

import base64
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm.byte_bpe import DEFAULT_RANKS, ByteBpe, decode_tokens, encode_texts
from gridlake.llm.jobs import token_digests
from tests.llm.corpus import make_text, table, with_conflicting_columns
from tests.support import physical_plan

# Pre-tokenization regex corresponding to the BPE rank file.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_CHARS = "  \n\t\r'sdaà1.\x00\x1c\x85\xa0\u2003\u3000\u180e\ufeff語🙂"


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe()


@pytest.fixture(scope="module")
def by_ranks() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS) | st.text(st.characters(max_codepoint=0x600)),
        max_size=4,
    )
)
def test_encoding_matches_reference_and_round_trips(vocabulary, by_ranks, texts):
    column = pa.array(texts, pa.string())
    ids, bounds = vocabulary.encode(column)
    spans = list(zip(*vocabulary.offsets(column, ids, bounds)))
    for text, start, stop in zip(texts, bounds, bounds[1:]):
        assert ids[start:stop].tolist() == by_ranks.encode_ordinary(text)
        assert spans[start:stop] == vocabulary.tokenizer.encode(text).offsets
    assert vocabulary.decode(ids, bounds).to_pylist() == [
        text.encode() for text in texts
    ]


def test_token_digests_match_reference_without_shuffle(spark, medium_dir, by_ranks):
    digests_df = token_digests(spark, medium_dir)
    actual = {row.doc_id: tuple(row)[1:] for row in digests_df.collect()}
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        ids = np.array(by_ranks.encode_ordinary(doc["text"]), "<u4")
        text = doc["text"]
        expected = (
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
            len(text),
        )
        assert actual[doc["doc_id"]] == expected
    assert "Exchange" not in physical_plan(digests_df)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, packed):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "🙂",
        "🙂",
        "a" * 100_000,
        make_text(1, 300_000),
    ]
    rows = zip([1, None, 2, 3, 3, 4, 5], texts)
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "token_ids"
    )
    encoded_df = encode_texts(docs, vocabulary, packed=packed, offsets=True)
    assert [row.text for row in decode_tokens(encoded_df, vocabulary).collect()] == [
        "",
        *texts[1:],
    ]
    assert encode_texts(docs.limit(0), vocabulary, packed=packed).isEmpty()


def test_decode_replaces_partial_characters_and_unknown_ids(
    spark, vocabulary, by_ranks
):
    first, *rest = by_ranks.encode_ordinary("🙂")
    rows = [(1, [first]), (2, [first, *rest]), (3, [64, None, 10**6, -5]), (4, None)]
    tokens_df = table(spark, rows, "doc_id long, token_ids array<int>")
    partial, complete, unknown, null = decode_tokens(tokens_df, vocabulary).collect()
    assert (partial.decoded, partial.text) == (
        by_ranks.decode_single_token_bytes(first),
        "\ufffd",
    )
    assert (complete.text, unknown.text, null.text) == ("🙂", "a" + 3 * "\ufffd", "")
