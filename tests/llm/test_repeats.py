from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm import jobs, repeats
from gridlake.llm.induced_sort import SuffixSorter
from gridlake.llm.repeats import remove_repeats
from gridlake.llm.tables import read_table
from tests.llm.corpus import documents, make_text, table, with_conflicting_columns
from tests.support import physical_plan


def assert_matches_brute_force(docs, min_bytes: int, **options) -> list:
    docs = docs.withColumn("original", docs.text)
    rows = remove_repeats(docs, min_bytes, **options).collect()
    texts = [(row.original or "").encode() for row in rows]
    assert len(rows) == docs.count()

    def hash_windows(text: bytes):
        return (hash(text[i : i + min_bytes]) for i in range(len(text) - min_bytes + 1))

    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    for row, text in zip(rows, texts):
        mask = bytearray(len(text))
        for i, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                mask[i : i + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        assert list(map(tuple, row.removed_spans)) == spans
        assert row.kept_bytes == bytes(
            byte for byte, removed in zip(text, mask) if not removed
        )
        assert (row.n_bytes, row.n_removed) == (len(text), mask.count(b"x"))
    return rows


@settings(max_examples=120)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab", b"aaaa", b"cab"])
    ).map(b"".join),
    st.integers(1, 4),
    st.sampled_from([1, 6, 90]),
    st.sampled_from([5, 64]),
)
def test_suffix_and_lcp_arrays_match_brute_force(
    tmp_path_factory, chunk, n_repeats, max_lcp, block_size
):
    text = chunk * n_repeats
    temp_dir = str(tmp_path_factory.getbasetemp())
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), max_lcp, temp_dir, block_size)
    starts, lcp = (
        np.concatenate(blocks).tolist() for blocks in zip(*sorter.descending())
    )
    assert starts == sorted(range(len(text) + 1), key=lambda i: text[i:], reverse=True)
    prefixes = [
        os.path.commonprefix([text[a:], text[b:]]) for a, b in zip(starts, starts[1:])
    ]
    assert lcp == [0, *(min(len(prefix), max_lcp) for prefix in prefixes)]


def test_suffix_sort_peak_memory_is_below_shard_size(tmp_path):
    text = np.frombuffer((make_text(1, 120_000) * 2).encode(), np.uint8)
    tracemalloc.start()
    blocks = SuffixSorter(text, 32, str(tmp_path), block=2048).descending()
    n_suffixes = sum(len(starts) for starts, _ in blocks)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_suffixes == len(text) + 1 and peak_bytes < len(text)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(("min_bytes", "shard_bytes"), [(13, 1 << 20), (12, 300)])
def test_removes_dense_repeats_with_small_alphabet(
    spark, as_if_large, min_bytes, shard_bytes
):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 40))) for _ in range(25)]
    texts += ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(40)]
    texts += [
        f"{make_text(n, 3)} a passage that many share {make_text(n + 500, 3)}"
        for n in range(200)
    ]
    texts += [
        "z" * min_bytes,
        "y" * (min_bytes + 1),
        "pq" * 7,
        "rstuvwx",
        "rstuvwx",
        "rstuvwx",
    ]
    assert_matches_brute_force(
        documents(spark, texts), min_bytes, shard_bytes=shard_bytes
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_removes_both_word_and_byte_level_repeats(spark, shard_bytes):
    rng = random.Random(5)
    separators = [" ", " ", " ", "\n", " \t", "\u00a0", "\u3000"]
    texts = [
        "".join(
            rng.choice(["a", "à", "ab", "—"]) + rng.choice(separators) for _ in range(n)
        ).strip()
        for n in range(50)
    ]
    texts += [
        f"{make_text(n, 3)} x y z x z y {make_text(n + 500, 3)}" for n in range(100)
    ]
    texts += [
        " ",
        "q " * 9000,
        "one-word-that-is-long-enough!",
        "(one-word-that-is-long-enough)",
    ]

    def iter_windows(text: str):
        data = text.encode()
        word_matches = list(re.finditer(r"\S+", text))
        yield from ((data[i : i + 24], i, i + 24) for i in range(len(data) - 23))
        for ngram in (word_matches[i : i + 6] for i in range(len(word_matches) - 5)):
            byte_offsets = (
                len(text[:pos].encode()) for pos in (ngram[0].start(), ngram[-1].end())
            )
            yield tuple(word[0] for word in ngram), *byte_offsets

    counts = Counter(window for text in texts for window, _, _ in iter_windows(text))
    result_df = remove_repeats(
        documents(spark, texts), 24, min_words=6, shard_bytes=shard_bytes
    )
    for row, text in zip(result_df.orderBy("doc_id").collect(), texts, strict=True):
        mask = bytearray(len(text.encode()))
        for window, start, end in iter_windows(text):
            if counts[window] > 1:
                mask[start:end] = b"x" * (end - start)
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        assert (list(map(tuple, row.removed_spans)), row.n_removed) == (
            spans,
            mask.count(b"x"),
        )


def test_sample_documents_and_edge_case_rows_match_brute_force(spark, small_dir):
    passage = make_text(1, 90)
    long_text = make_text(2, 110_000)
    rows = [
        (-1, None),
        (-2, ""),
        (-3, make_text(3, 90)),
        (-3, make_text(3, 90)),
        (-3, make_text(4, 90)),
    ]
    rows += [(None, f"é{passage}é"), (None, f"©{passage}è"), (-4, "a" * 30_000)]
    rows += [(-5, long_text), (-6, long_text[230_000:270_000]), (-7, long_text[-400:])]
    edge_cases_df = table(spark, rows, "doc_id long, text string")
    docs = edge_cases_df.union(
        read_table(spark, small_dir, "documents").select(*edge_cases_df.columns)
    )
    actual = assert_matches_brute_force(
        with_conflicting_columns(docs, "spans", "n_bytes", "id_hash"), 400
    )
    assert [row.text for row in actual if row.doc_id in (None, -4)] == ["", "", ""]
    assert [(row.text, row.spans) for row in actual if row.doc_id == -1] == [
        (None, "extra")
    ]


def test_filter_on_output_text_evaluates_udf_once(spark):
    result_df = remove_repeats(documents(spark, ["abcd", "abcd-e"]), 4)
    non_empty_df = result_df.filter("text != ''").select("doc_id", "text")
    assert physical_plan(non_empty_df).count("- ArrowEvalPython") == 1
    assert list(map(tuple, non_empty_df.collect())) == [(1, "-e")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_common_passage_does_not_cause_per_window_join_fanout(spark, monkeypatch):
    passage = make_text(1, 60)
    join_row_counts = []
    original_join = repeats.keyed_join
    texts = [
        f"{make_text(n + 2, 4)} {passage} {make_text(n + 500, 4)}" for n in range(200)
    ]

    def spy_keyed_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(repeats, "keyed_join", spy_keyed_join)
    docs = documents(spark, texts)
    assert_matches_brute_force(
        docs.union(docs.filter("doc_id < 3")), 100, shard_bytes=5000
    )
    assert len(join_row_counts) == 2 and max(join_row_counts) < 20 * len(texts)


def test_digests_report_shared_passage_below_removal_threshold(spark, tmp_path):
    passage, shorter = (
        " ".join(f"{c}{i}" for i in range(n)) for c, n in [("a", 51), ("b", 50)]
    )
    texts = [f"x {passage} y", f"z {passage}", f"v {shorter}", f"w {shorter}", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.repeat_digests(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_passage_bytes for row in rows] == [
        len(passage),
        len(passage),
        0,
        0,
        0,
    ]
    assert [row.n_removed for row in rows] == [0] * 5
