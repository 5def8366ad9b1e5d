from __future__ import annotations

import pytest

from tests.examples import make_clean_tables, write_exports
from vetferry.catalog import jobs
from vetferry.cli import main


def test_cli_runs_migration_end_to_end(spark, store, tmp_path, caplog):
    exports_path = write_exports(tmp_path / "exports", make_clean_tables())
    save_path = str(tmp_path / "saved")
    options = [
        "--output-root",
        store.root,
        "--clinic",
        "south",
        "--preview-rows",
        "1",
        "--no-validate",
    ]
    main(
        [
            "migrate_source",
            exports_path,
            "vet_system_five",
            *options,
            "--save",
            save_path,
        ]
    )
    assert spark.read.parquet(save_path).count() == store.read_records().count() == 2
    assert "6500" in caplog.text and "findings" not in caplog.text


@pytest.mark.parametrize(
    "arguments",
    [[], ["no_such_job"], ["extract_clinic"], ["extract_clinic", "in", "--clinic"]],
    ids=str,
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in jobs() if name not in help_text] == []
