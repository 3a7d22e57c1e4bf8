"""End-to-end CLI tests covering arguments, written output and exit codes."""

import gzip

import pytest

from tests.comparison import collect_rows
from wardledger.cli import main
from wardledger.sources.datasets import get_latest_dataset, open_dataset, write_dataset
from wardledger.sources.files import write_record
from wardledger.sources.tables import read_billing_tables

AS_OF = ["--as-of", "2024-02-14 12:00:00"]


def run(*args):
    return main([*map(str, args), *AS_OF])


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert (
        "daily_revenue: What the listed cashiers billed on each recent day."
        in capsys.readouterr().out
    )


def test_report_runs_on_backup_slot(spark, awkward_dir, tmp_path):
    assert run("backup", awkward_dir, tmp_path / "here", tmp_path / "there") == 0
    slot = get_latest_dataset(spark, tmp_path / "there").folder
    options = ["--format", "csv", "--collation", "UNICODE_CI_AI"]
    assert run("report", slot, tmp_path / "report", tmp_path / "sent", *options) == 0
    assert len(open_dataset(spark, tmp_path / "sent").row_counts) == 11


@pytest.mark.parametrize("landed_first", [True, False])
def test_site_reports_are_published_from_dump_files(spark, tmp_path, landed_first):
    # Synthetic test dump.
    text = (
        "INSERT INTO `patient` (`patient_id`, `voided`, `date_created`) VALUES (1,0,'2024-02-13 09:00:00');\n"
        "-- Dump completed\n"
    )
    (tmp_path / "folders" / "7").mkdir(parents=True)
    (tmp_path / "folders" / "7" / "db_backup_Tuesday.sql.gz").write_bytes(
        gzip.compress(text.encode())
    )
    if landed_first:
        assert run("land-dumps", tmp_path / "folders", tmp_path / "tables") == 0
    source_args = (
        [tmp_path / "tables"]
        if landed_first
        else ["--from-folders", tmp_path / "folders"]
    )
    assert run("site-reports", *source_args, tmp_path / "work", tmp_path / "sent") == 0
    counts_df = (
        open_dataset(spark, tmp_path / "sent")
        .table("registration_counts")
        .orderBy("row_no")
    )
    assert [(row.site_id, row.Count) for row in counts_df.collect()] == [
        (7, 1),
        (7, 1),
        (7, 1),
        (7, 0),
    ]


def test_daily_run_replicates_backup_and_report_can_be_republished(
    spark, empty_dir, tmp_path
):
    output_dirs = [tmp_path / name for name in ("backups", "work", "published")]
    assert (
        run("daily", empty_dir, *output_dirs, "--backup-replica", tmp_path / "off-site")
        == 0
    )
    assert (
        get_latest_dataset(spark, tmp_path / "off-site").properties["slot"]
        == "Wednesday"
    )
    assert (
        run(
            "publish",
            get_latest_dataset(spark, tmp_path / "published").folder,
            tmp_path / "sent",
        )
        == 0
    )
    assert len(open_dataset(spark, tmp_path / "sent").row_counts) == 11


def test_export_dump_writes_database_as_sql(spark, awkward_dir, tmp_path):
    assert run("export-dump", awkward_dir, tmp_path) == 0
    text = b"".join(
        gzip.decompress(path.read_bytes()) for path in sorted(tmp_path.glob("*/part-*"))
    )
    assert text.startswith(b"DROP TABLE IF EXISTS `patient`;")
    assert text.endswith(b"-- Dump completed on 2024-02-14 12:00:00\n")


def test_query_reads_settings_from_arguments(spark, awkward_dir, tmp_path):
    options = ["--cashiers", "08", "--save", tmp_path / "lines"]
    assert run("query", "in_list", awkward_dir, *options) == 0
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "lines")).select("cashier").distinct()
    ) == [("08",)]


def test_site_reports_fail_when_no_site_has_a_dump(spark, empty_dir, tmp_path, caplog):
    assert run("site-reports", empty_dir, tmp_path / "work", tmp_path / "sent") == 1
    assert "has a dump to report on" in caplog.text


def test_verify_detects_content_mismatch_with_equal_row_counts(spark, tmp_path, caplog):
    write_dataset({"numbers": spark.range(3)}, tmp_path / "stored")
    write_dataset({"numbers": spark.range(3)}, tmp_path / "true", file_format="csv")
    write_dataset({"numbers": spark.range(1, 4)}, tmp_path / "other")
    assert run("verify", tmp_path / "stored", tmp_path / "true") == 0
    assert run("verify", tmp_path / "stored", tmp_path / "other") == 1
    assert "numbers (other_rows)" in caplog.text


def test_job_does_not_overwrite_its_input(spark, tmp_path, caplog):
    slot = write_dataset(
        {"numbers": spark.range(3)}, tmp_path / "backups" / "Wednesday"
    ).folder
    assert (
        run(
            "backup", slot, tmp_path / "elsewhere" / ".." / "backups", tmp_path / "copy"
        )
        == 1
    )
    assert "which this job writes" in caplog.text
    assert run("publish", slot, tmp_path / "backups" / "Wed") == 0


def test_failure_returns_exit_code_one(spark, tmp_path):
    assert (
        run("backup", tmp_path / "nowhere", tmp_path / "here", tmp_path / "there") == 1
    )


@pytest.mark.parametrize("state", ["failed", "writing"])
def test_commands_reject_incomplete_slot(spark, empty_dir, tmp_path, caplog, state):
    slot = write_dataset(read_billing_tables(spark, empty_dir), tmp_path / "slot")
    write_record(
        spark, f"{slot.folder}/_manifest.json", {**slot.manifest, "state": state}
    )
    assert run("report", slot.folder, tmp_path / "report", tmp_path / "sent") == 1
    assert run("query", "daily_revenue", slot.folder) == 1
    assert run("backup", slot.folder, tmp_path / "here", tmp_path / "there") == 1
    assert run("export-dump", slot.folder, tmp_path / "dump") == 1
    assert caplog.text.count("was not written to its end") >= 4
    assert [path.name for path in tmp_path.iterdir()] == ["slot"]
