from contextlib import nullcontext

import pytest

from swipelake.llm import __main__ as command
from swipelake.llm.queries import REPORTS
from tests.llm.corpora import read_sample_table


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        command.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)


def test_save_writes_report_to_parquet(spark, sample_dir, output, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: nullcontext(spark))
    command.main(["benchmark_overlap", sample_dir, "--save", output])
    assert spark.read.parquet(output).count() == len(
        read_sample_table(sample_dir, "documents")
    )
