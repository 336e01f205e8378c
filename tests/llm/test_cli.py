"""Test that each CLI command reads stored tables and writes new output without overwriting."""

import shlex

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyguard.llm.cli import main
from tallyguard.llm.queries import word_tokenizer_file
from tests.llm.corpus import table

# These texts are synthetic.
TEXTS = ["the quill runs past the old mill"] * 2 + ["Released under the MIT License."]


@pytest.fixture
def run(spark, tmp_path):
    pq.write_table(table(TEXTS, lang=["en"] * 3, source=[*"aab"]), tmp_path / "docs")
    pq.write_table(pa.table({"item_id": [1], "text": TEXTS[:1]}), tmp_path / "items")
    pq.write_table(pa.table({"source": ["b"], "weight": [1]}), tmp_path / "weights")
    np.array([7, 7, 9, 7, 9], "<u2").tofile(tmp_path / "ids")
    paths = {
        "d": shlex.quote(str(tmp_path)),
        "tokenizer": shlex.quote(word_tokenizer_file()),
    }
    return lambda command: main(shlex.split(command.format(**paths)))


@pytest.mark.parametrize(
    ("command", "result", "column", "expected"),
    [
        ("languages {d}/docs {d}/docs", "", "lang_pred", ["en"] * 3),
        ("deduplicate {d}/docs", "", "doc_id", [0, 2]),
        ("decontaminate {d}/docs {d}/items", "", "doc_id", [2]),
        ("mix --max-copies 3 {d}/docs {d}/weights", "", "doc_id", [2, 2, 2]),
        ("shard --shards 1 {d}/docs", "shard=0", "slot", [0, 1, 2]),
        ("perplexity {d}/docs {d}/docs", "", "n_known", [6, 8, 8]),
        ("licenses {d}/docs", "", "licenses", [[], [], ["MIT"]]),
        ("quality --policy 1 {d}/docs", "verdicts", "failed_rules", ["too_short"] * 3),
        ("tokenize {d}/docs {tokenizer}", "segments", "start", [0]),
        ("count-tokens --end-id 9 {d}/ids", "", "n_tokens", [1, 2]),
    ],
)
def test_command_writes_expected_output(
    spark, run, tmp_path, command, result, column, expected
):
    assert run(command + " {d}/out") == 0
    rows = spark.read.parquet(str(tmp_path / "out" / result)).collect()
    assert sorted(row[column] for row in rows) == expected


def test_rejects_missing_input_and_existing_output(run, capsys):
    assert run("shard {d}/absent {d}/out") == run("shard {d}/docs {d}/docs") == 1
    input_error, output_error = capsys.readouterr().err.splitlines()
    assert "is missing" in input_error and "Refusing to replace" in output_error
