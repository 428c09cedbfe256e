"""End-to-end tests for the corpus CLI commands."""

import pytest

from drillframe import cli
from drillframe.llm.commands import COMMANDS
from drillframe.llm.tables import SCHEMAS
from drillframe.sources.runs import get_current_run


@pytest.mark.parametrize(
    ("lines", "column"),
    [
        ("query benchmark_leaks {corpus} {output}", "leaks"),
        (
            "count {documents} {output}-cache {output} --tokenizer piece_bpe_32k.model",
            "n_tokens",
        ),
        ("fingerprint {documents} {output}", "fingerprint"),
        ("deduplicate {documents} {output} --max-distance 1", "text"),
        ("decontaminate {documents} {benchmark} {output}", "text"),
        ("pack {documents} {output} --capacity 256", "token_ids"),
        ("format-chats {conversations} {output}", "loss_spans"),
        (
            "write-warc {pages} {output}-files; read-warc {output}-files {output}",
            "payload",
        ),
    ],
)
def test_command_writes_result_table(
    spark, small_data_dir, output, monkeypatch, lines, column
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    paths = {name: f"{small_data_dir}/{name}.parquet" for name in SCHEMAS}
    paths |= {"corpus": small_data_dir, "output": output}
    for command_line in lines.split(";"):
        cli.main([arg.format(**paths) for arg in command_line.split()], COMMANDS)
    assert get_current_run(spark, output).read("result").first()[column] is not None
