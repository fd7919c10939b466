"""End-to-end tests for the corpus CLI commands, from Parquet input to Parquet output."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shoplake.llm.cli import main
from shoplake.llm.queries import BYTE_TOKENIZER
from shoplake.llm.token_files import read_tokens
from shoplake.llm.tokenizing import ID_TYPE, id_bytes, tokenizer_path
from tests.helpers import arrow_table
from tests.llm.corpora import get_reference_token_ids, generate_text

TEXTS = [
    generate_text(1),
    generate_text(1),
    f"{generate_text(1)} ka",
    f"{generate_text(2, lang='bb')}\nReleased under the MIT License.",
]
LANGUAGES = ["aa", "aa", "aa", "bb"]
QUALITIES = [1, 1, 1, 0]
PATHS = ["a/x", "b/x", "b/c/x", "b/LICENSE"]


@pytest.fixture
def run(spark, tmp_path):
    source = tmp_path / "in"
    schema = "doc_id bigint, text string, lang string, quality int, path string"
    pq.write_table(
        arrow_table(schema, list(zip(range(4), TEXTS, LANGUAGES, QUALITIES, PATHS))),
        source,
    )

    def run_command(command, *options):
        output = str(tmp_path / command)
        main(
            [
                command,
                str(source),
                output,
                *(option.format(source=source) for option in options),
            ],
            spark,
        )
        return output

    return run_command


def values(spark, path, column):
    return [row[column] for row in spark.read.parquet(path).orderBy("doc_id").collect()]


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        (["language"], "lang_pred", LANGUAGES),
        (["quality", "--labels", "{source}"], "predicted", QUALITIES),
        (["licenses"], "license", [None, "MIT", "MIT", "MIT"]),
        (["exact-dedup"], "doc_id", [1, 2, 3]),
        (["near-dedup"], "doc_id", [0, 3]),
        (["shard", "--target-bytes", "1500"], "text", TEXTS),
    ],
)
def test_command_writes_operator_output(spark, run, command, column, expected):
    assert values(spark, run(*command), column) == expected


def test_token_commands_match_reference_tokenizer(spark, run):
    options = ("--tokenizer", tokenizer_path(BYTE_TOKENIZER))
    ids = get_reference_token_ids(BYTE_TOKENIZER, TEXTS)
    assert values(spark, run("encode", *options), "token_ids") == list(
        map(id_bytes, ids)
    )

    expected_tokens = [token for doc_tokens in ids for token in (*doc_tokens, 7)]
    stored = read_tokens(spark, run("write-tokens", *options, "--end-id", "7")).orderBy(
        "start"
    )
    assert b"".join(row.token_ids for row in stored.collect()) == id_bytes(
        expected_tokens
    )

    sequences = spark.read.parquet(
        run("pack", *options, "--end-id", "7", "--capacity", "100")
    ).collect()
    packed = np.concatenate(
        [np.frombuffer(row.token_ids, ID_TYPE)[: row.n_tokens] for row in sequences]
    )
    assert sorted(packed) == sorted(expected_tokens)


def test_does_not_overwrite_existing_output(spark, run):
    output = run("fingerprint")
    with pytest.raises(AnalysisException, match="already exists"):
        run("fingerprint")
    assert len(set(values(spark, output, "fingerprint"))) == 3
