"""Tests for the CLI commands and their exit codes."""

from collections import Counter

import pytest

from idloom.cli import all_jobs, main
from idloom.sources.registry import StoredRegistry
from idloom.sources.stored_table import read_published
from tests import worked_example as example
from tests.support import add_file, collect_multiset, write_tables


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path / "tables", registry=example.REGISTRY, feed=zip(example.FEED)
    )


@pytest.fixture
def registry(spark, tmp_path, tables):
    root = str(tmp_path / "registry")
    assert (
        main(
            ["import", "--rows", f"{tables}/registry.parquet", "--registry", root],
            spark,
        )
        == 0
    )
    return root


def test_load_reports_failures_and_resumes_after_stop(
    spark, tmp_path, tables, registry, output_dir
):
    (tmp_path / "ids.txt").write_text("\n".join(example.FEED) + "\n")
    (tmp_path / "empty.txt").write_text("")

    def run_load(id_list, *options):
        path_args = ["--registry", registry, "--names", tables, "--output", output_dir]
        return main(
            [
                "load",
                "--id-list",
                str(tmp_path / id_list),
                "--date",
                "2024-01-31",
                *path_args,
                *options,
            ],
            spark,
        )

    assert (
        run_load("empty.txt")
        == run_load("absent.txt")
        == run_load("ids.txt", "--user", "Nobody")
        == 1
    )
    assert run_load("ids.txt", "--run-id", "week5", "--stop-after", "bulk_written") == 1
    assert collect_multiset(StoredRegistry(spark, registry).read()) == Counter(
        example.REGISTRY
    )
    assert run_load("ids.txt", "--run-id", "week5") == 0
    assert collect_multiset(StoredRegistry(spark, registry).read()) == Counter(
        example.RETAINED_ROWS + example.links()
    )


def test_load_from_downloaded_responses(spark, tmp_path, tables, registry, output_dir):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    (download_dir / "1.xml").write_text(
        "<R>" + "".join(f"<Id>{ext_id}</Id>\n" for ext_id in example.FEED[1:]) + "</R>"
    )
    (download_dir / "2.xml").write_text("")
    command = ["load", "--xml-files", str(download_dir), "--date", "2024-01-31"]
    command += ["--registry", registry, "--names", tables, "--output", output_dir]

    assert main(command, spark) == 1
    (download_dir / "2.xml").write_text(f"<Id>{example.FEED[0]}</Id>")
    assert main(command, spark) == 0
    assert collect_multiset(StoredRegistry(spark, registry).read()) == Counter(
        example.RETAINED_ROWS + example.links()
    )


def test_export_delete_append_and_restore_round_trip(
    spark, tables, registry, output_dir
):
    path_args = ["--registry", registry, "--output", output_dir]
    commands = [
        (["export", *path_args], example.REGISTRY),
        (
            ["delete", "--registry", registry, "--names", tables, "--namespace", "GEO"],
            example.RETAINED_ROWS,
        ),
        (["append", "--files", f"{output_dir}/export", *path_args], example.REGISTRY),
        (["restore", "--registry", registry, "--version", "2"], example.RETAINED_ROWS),
    ]
    for command, expected in commands:
        assert main(command, spark) == 0
        assert collect_multiset(StoredRegistry(spark, registry).read()) == Counter(
            expected
        )


def test_export_requires_imported_registry(spark, tables, output_dir):
    assert main(["export", "--registry", tables, "--output", output_dir], spark) == 1


def test_run_forwards_settings_and_writes_result(spark, tables, output_dir):
    assert (
        main(
            [
                "run",
                "accepted_matches",
                "--tables",
                tables,
                "--output",
                output_dir,
                "--type",
                "Probe",
            ],
            spark,
        )
        == 0
    )
    assert collect_multiset(read_published(spark, f"{output_dir}/result")) == Counter(
        [("700", 11)]
    )


def test_run_reports_failure_on_empty_feed_but_writes_result(
    spark, tmp_path, output_dir
):
    tables = write_tables(tmp_path / "no_feed", registry=example.REGISTRY)
    assert (
        main(
            ["run", "refresh_namespace", "--tables", tables, "--output", output_dir],
            spark,
        )
        == 1
    )
    assert collect_multiset(read_published(spark, f"{output_dir}/result")) == Counter(
        example.REGISTRY
    )


def test_import_rejects_duplicate_keys(spark, tables, output_dir):
    add_file(tables, "registry", example.REGISTRY[:1])
    assert (
        main(
            [
                "import",
                "--rows",
                f"{tables}/registry.parquet",
                "--registry",
                output_dir,
            ],
            spark,
        )
        == 1
    )
    assert StoredRegistry(spark, output_dir).version == 0


def test_load_supports_quality_gate_and_undo(spark, tables, registry, output_dir):
    path_args = ["--registry", registry, "--names", tables]
    load_command = [
        "load",
        "--feed",
        f"{tables}/feed.parquet",
        "--output",
        output_dir,
        *path_args,
    ]
    assert (
        main([*load_command, "--max-lost-share", "0.25"], spark)
        == main(["undo", *path_args], spark)
        == 1
    )
    assert main(load_command, spark) == main(["undo", *path_args], spark) == 0
    assert collect_multiset(StoredRegistry(spark, registry).read()) == Counter(
        example.REGISTRY
    )


def test_jobs_lists_every_job(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )


def test_jobs_prints_full_description_of_named_job(capsys):
    assert main(["jobs", "load_gates"]) == 0
    assert "empty_feed" in capsys.readouterr().out
