import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from starcellar.llm.cli import OPERATORS, main


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command and return its output rows. Table and dict arguments are written to files and passed by path."""

    def to_cli_arg(index, argument):
        path = tmp_path / f"argument{index}"
        if isinstance(argument, str):
            return argument
        if isinstance(argument, dict):
            path.write_text(json.dumps(argument))
        else:
            pq.write_table(argument, path)
        return str(path)

    def run_cli(*arguments):
        main(
            [
                *(to_cli_arg(*indexed_arg) for indexed_arg in enumerate(arguments)),
                "--output",
                str(tmp_path / "result"),
            ]
        )
        return sorted(
            spark.read.parquet(str(tmp_path / "result")).collect(),
            key=lambda row: row[0],
        )

    return run_cli


def make_documents(*texts, **columns):
    return pa.table({"doc_id": range(len(texts)), "text": texts, **columns})


@pytest.mark.parametrize("operator", OPERATORS)
def test_every_operator_prints_help(capsys, operator):
    with pytest.raises(SystemExit, match="0"):
        main([operator.__name__, "--help"])
    assert "a Parquet table" in capsys.readouterr().out


def test_options_are_passed_to_operator(run):
    benchmark = pa.table({"item_id": [1], "text": ["a b c d"]})
    rows = run(
        "decontaminate",
        make_documents("a b x", "a b x y z"),
        benchmark,
        "--width",
        "2",
        "--max-coverage",
        "1/2",
    )
    assert [(row.n_hit, row.contaminated) for row in rows] == [(2, True), (2, False)]


def test_sources_are_weighted_by_name(run):
    rows = run(
        "mix_sources",
        make_documents(*"abcd", source=["web", "books", "spam", None]),
        {"web": 1, "books": 3.0},
    )
    assert [row.source for row in rows] == ["web", "books", "books", "books"]


def test_tool_schemas_are_loaded_from_file(run):
    # Synthetic chat turn.
    tool_call = '<tool_call>{"id": "a", "name": "fetch", "arguments": {}}</tool_call>'
    turns = pa.table(
        {"conv_id": [1], "turn": [0], "role": ["assistant"], "text": [tool_call]}
    )
    (row,) = run("format_chats", turns, {"fetch": {"required": ["url"]}})
    assert row.problems == ["missing_result", "$.url:required"]


def test_classifier_is_trained_on_provided_examples(run):
    (row,) = run(
        "score_toxicity",
        make_documents("anything"),
        pa.table({"text": ["rude"], "toxic": [1]}),
    )
    assert row.toxicity > 0.5


def test_existing_output_is_not_overwritten(run):
    run("scan_secrets", make_documents("first"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("scan_secrets", make_documents("second"))
