import pyarrow as pa
import pyarrow.parquet
import pytest

import corpus_pipeline
from starcellar.sources.scratch import checkpoint
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_conflicting_columns,
)

# All documents are synthetic, including the insults and the email address.
BENCHMARK_TEXT = random_text(1000, 30, ["alpha", "beta", "gamma", "delta"])
CLEAN_TEXTS = {
    doc_id: random_text(doc_id, 100, 300) for doc_id in [*range(60), *range(100, 500)]
}
TOXIC_TEXTS = {
    doc_id: f"{random_text(doc_id, 100, 300)} worthless idiot"
    for doc_id in range(60, 80)
}
INJECTED_TEXTS = {
    80: CLEAN_TEXTS[1],
    81: CLEAN_TEXTS[2].upper().replace(" ", "\n"),
    82: f"{random_text(82, 100, 300)} {BENCHMARK_TEXT}",
    83: f"{random_text(83, 50_000, 300)} {BENCHMARK_TEXT}",
    84: f"{random_text(84, 100, 300)} ann@example.com",
}
TEXTS = (
    CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS | dict(enumerate(EDGE_CASE_TEXTS, 90))
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if doc_id % 2 else "en",
            "source": [None, "a", "b"][doc_id % 3],
        }
        | {"n_chars": text and len(text) or None}
        for doc_id, text in TEXTS.items()
    ]
    tables = {
        "documents": [
            *documents,
            documents[0],
            {**documents[0], "doc_id": None, "text": random_text(99, 100, 300)},
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_TEXTS)}
            for doc_id in [*CLEAN_TEXTS, *range(60, 75)]
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_TEXT}],
    }
    for name, rows in tables.items():
        pyarrow.parquet.write_table(
            pa.Table.from_pylist(rows), path / f"{name}.parquet"
        )
    return str(path)


@pytest.fixture(scope="module")
def after(spark, folder):
    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, folder))
        results[name] = docs.collect()
    return results


def ids(rows):
    return {row.doc_id for row in rows}


def test_each_stage_drops_only_expected_documents(after):
    assert ids(after["toxicity"]) == {None, *TEXTS} - set(TOXIC_TEXTS)
    assert ids(after["toxicity"]) - ids(after["near_duplicates"]) == {80, 81, 91, 92}
    assert len(after["near_duplicates"]) == len(ids(after["near_duplicates"]))
    assert ids(after["near_duplicates"]) - ids(after["decontamination"]) == {82}
    assert len(after["personal_data"]) == len(after["decontamination"])


def test_only_texts_with_findings_are_rewritten(after):
    changed = {
        row.doc_id: row
        for row in after["personal_data"]
        if row.doc_id and row.text != TEXTS[row.doc_id]
    }
    assert {doc_id: row.text for doc_id, row in changed.items()} == {
        83: TEXTS[83].replace(BENCHMARK_TEXT, ""),
        84: TEXTS[84].replace("ann@example.com", "[EMAIL]"),
    }
    assert all(row.n_chars == len(row.text) for row in changed.values())


def test_single_mention_of_surname_is_generalised_after_deduplication(spark, folder):
    # The name and phone number are synthetic.
    pii_text = f"{random_text(85, 100, 300)} Thornquist +49 30 1234 5678"
    other_texts = {doc_id: f"the {CLEAN_TEXTS[doc_id]}" for doc_id in range(60)}
    docs = make_corpus(spark, [*other_texts.items(), (85, pii_text), (86, pii_text)])
    deduplicated_df = checkpoint(
        corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    )
    rows = corpus_pipeline.sanitise_personal_data(
        spark, deduplicated_df, folder
    ).collect()
    assert dict(map(tuple, rows)) == other_texts | {
        85: f"{random_text(85, 100, 300)} [th*] [PHONE]"
    }


def test_stages_preserve_input_columns(after):
    for name, rows in after.items():
        added_columns = ["copy_no"] if name == "mixing" else []
        assert list(rows[0].asDict()) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
            *added_columns,
        ]
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "extra"
        }


def test_run_applies_stages_in_order(spark, folder, after):
    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert {(*row[:5], row.copy_no) for row in mixed_rows} == {
        (*row[:5], row.copy_no) for row in after["mixing"]
    }
    assert {row.copy_no for row in mixed_rows} == {1, 2, 3}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert (
        stage(
            spark, spark.read.parquet(f"{folder}/documents.parquet").limit(0), folder
        ).collect()
        == []
    )
