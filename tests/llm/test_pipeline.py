from __future__ import annotations

from hashlib import sha256

import corpus_pipeline
from gridlake.llm.tables import stored
from tests.llm.corpus import make_text, table, with_conflicting_columns, make_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = make_text(500, 120)
    texts = {n: make_text(n, 300) for n in range(60)}
    # Add synthetic spam, duplicates, a shared passage, and null and empty texts.
    texts |= {
        60: "BUY!!! NOW!!! " * 200,
        61: texts[1],
        62: texts[2] + " more",
        63: None,
        64: "",
    }
    texts |= {3: f"{texts[3]}:{passage}", 4: f"{passage};{texts[4]}", 65: passage}
    texts |= {66: make_text(66, 20_000)}
    rows = [
        (n, t, None, ["a", "a", "b", None][n % 4], t and len(t) or 0)
        for n, t in texts.items()
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA), "kept", "n_removed", "copy_no"
    )
    labels = [*((n, 1) for n in [*range(40), 66]), (60, 0), (41, None), (None, 1)]
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, str(tmp_path)))
        stage_outputs[name] = docs.collect()

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(row.doc_id for row in stage_outputs[stage_name])

    assert get_doc_ids("quality") == sorted([*range(60), 5, 61, 62, 65, 66])
    assert get_doc_ids("near_duplicates") == [*range(60), 65, 66]
    expected = {n: texts[n] for n in [*range(60), 66]} | {
        3: make_text(3, 300) + ":",
        4: ";" + make_text(4, 300),
    }
    assert {
        row.doc_id: row.text for row in stage_outputs["repeated_passages"]
    } == expected
    assert len(set(get_doc_ids("mixture"))) < len(get_doc_ids("mixture"))
    for row in stage_outputs["mixture"]:
        assert (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        assert row.kept == row.n_removed == row.copy_no == "extra"
    assert get_doc_ids("tokens") == get_doc_ids("mixture")
    for row in stage_outputs["tokens"]:
        assert row.decoded_sha256 == sha256(expected[row.doc_id].encode()).hexdigest()


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(spark):
    # Synthetic passages: 51 typical words, 51 single-byte words, and 50 words (below the minimum).
    typical = make_text(1, 51)
    shortest = " ".join(w[0] for w in make_words(2, 51))
    below_min = make_text(3, 50)
    assert len(typical.encode()) < 400 and len(shortest.encode()) == 101
    texts = [
        f"<{n}s {passage} s{n}>"
        for n, passage in enumerate([typical, shortest, below_min] * 2)
    ]
    # Two overlapping short repeats must not count as one long repeat.
    words = make_words(4, 80)
    texts += [" ".join(part) for part in (words, words[:45], words[35:])]
    docs = table(
        spark,
        [(n, t, None, "a", len(t)) for n, t in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    rows = (
        corpus_pipeline.cut_repeated_passages(spark, docs, "")
        .orderBy("doc_id")
        .collect()
    )
    expected = [text.replace(typical, "").replace(shortest, "") for text in texts]
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
