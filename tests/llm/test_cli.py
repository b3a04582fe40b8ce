"""Tests for the command-line interface of the corpus operators."""

from coldframe.llm import cli, queries
from tests.support import collect_sorted


def test_help_lists_every_report():
    help_text = cli.build_parser().format_help()
    assert all(report.__name__.replace("_", "-") in help_text for report in cli.REPORTS)


def test_report_is_written_as_parquet(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    output_path = str(tmp_path / "licenses")
    cli.main(["license-scan", "--data-dir", corpus_dir, "--output", output_path])
    assert collect_sorted(spark.read.parquet(output_path)) == collect_sorted(
        queries.license_scan(spark, corpus_dir)
    )
