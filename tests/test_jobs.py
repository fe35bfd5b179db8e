"""End-to-end pipeline and CLI tests on a small set of synthetic leads and documents."""

import json
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from leadloom import cli
from leadloom.models import offline
from leadloom.plans import route
from leadloom.queries.settings import WEBHOOK_SECRET
from leadloom.sources.dataset import INPUT_SCHEMAS
from tests.support import (
    CSV_HEADER,
    POOLS,
    make_arrow_table,
    make_csv_record,
    make_webhook_event,
    make_inbound_request,
    make_message,
    make_thread_json,
    write_files,
)

CRM = offline.crm([rep for rep, _ in POOLS])


@pytest.fixture
def drop_folder(tmp_path):
    csv_lines = [
        CSV_HEADER,
        make_csv_record(
            id="1", company="Nordo", email="a@nordo.example", last_activity_days="3"
        ),
        make_csv_record(
            id="2",
            company="Sudo",
            email="b@sudo.example",
            deal_stage="Closed Won",
            last_activity_days="12",
        ),
        make_csv_record(id="3", company="Unlucky"),
        make_csv_record(id=""),
    ]
    files = {
        "leads.csv": "\n".join(csv_lines),
        "lead_001.txt": "Buyer: our deadline is the end of the month.",
        "mail.json": make_thread_json(
            2,
            make_message(
                "<p>Thanks for the lovely biscuits.</p>", ("From", "b@sudo.example")
            ),
        ),
        "lead_404.txt": "A call with someone the CRM has never heard of.",
        "cut.json": "{",
    }
    return write_files(tmp_path / "drop", files)


def test_cli_runs_each_pipeline_stage(
    spark, warehouse, tmp_path, drop_folder, capsys, settings
):
    def run_cli(*args):
        cli.main([*args, "--warehouse", warehouse.root])
        return capsys.readouterr().out

    settings({WEBHOOK_SECRET: ""})
    inbound_requests = [
        make_inbound_request(1, make_webhook_event(), signature=None),
        make_inbound_request(2, make_webhook_event(lead_id="9")["data"], "/assign"),
    ]
    for name, rows in {
        "rep_pools": POOLS,
        "inbound_requests": inbound_requests,
    }.items():
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
        )
    with pytest.raises(SystemExit, match="no table raw_leads"):
        run_cli("mart")

    run_cli(
        "load",
        "--leads",
        drop_folder,
        "--transcripts",
        drop_folder,
        "--as-of",
        "2026-04-01",
    )
    assert json.loads(run_cli("mart")) == {"leads_enriched": 4, "lead_mart": 4}
    assert spark.table("stg_leads").count() == 4
    merge_stats = json.loads(run_cli("merge", "--updates", drop_folder))
    assert (
        merge_stats["inserted"],
        merge_stats["updated"],
        merge_stats["unchanged"],
    ) == (0, 0, 3)
    assert (
        json.loads(run_cli("index", "--transcripts", drop_folder, "--rebuild"))[
            "indexed_chunks"
        ]
        == 3
    )
    assert "biscuits" in run_cli(
        "search", "lovely biscuits", "--limit", "1", "--list-leads"
    )
    assert (
        json.loads(run_cli("score", "--judge", "leadloom.models.offline:JUDGE"))[
            "rows_written"
        ]
        == 3
    )
    assert json.loads(run_cli("route", "--min-score", "40")) == {
        "total": 2,
        "valid": 2,
        "invalid": 0,
    }
    assert json.loads(run_cli("dispatch", "--data", str(tmp_path))) == {
        "assign": 2,
        "update_crm": 2,
        "alert": 1,
    }
    assert json.loads(run_cli("sync-crm", "--crm", f"{__name__}:CRM"))["ok"] == 2
    assert json.loads(run_cli("stream", "requests", "--data", str(tmp_path))) == {
        "batches": 1
    }
    assert len(json.loads(run_cli("compact", "rep_assignments"))["superseded"]) == 4
    assert json.loads(run_cli("tables"))["rep_assignments"] == 4
    assert "Sudo" in run_cli("show", "lead_scores", "--lead", "2")


def test_cli_query_writes_output_without_overwriting(spark, data_dir, tmp_path):
    args = [
        "query",
        "leads:lead_quality_checks",
        "--data",
        data_dir,
        "--output",
        str(tmp_path / "checks"),
    ]
    cli.main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args)
    assert pq.read_table(tmp_path / "checks").num_rows == 6


def test_cli_reports_descriptive_errors(spark, warehouse, drop_folder, capsys):
    with pytest.raises(SystemExit, match="input path does not exist: nowhere"):
        cli.main(
            [
                "load",
                "--warehouse",
                warehouse.root,
                "--leads",
                "nowhere",
                "--transcripts",
                drop_folder,
            ]
        )
    with pytest.raises(SystemExit, match="no table routing_decisions"):
        cli.main(["dispatch", "--warehouse", warehouse.root])
    with pytest.raises(SystemExit):
        cli.main(["score", "--warehouse", warehouse.root, "--judge", "json:dumps"])
    assert "json:dumps is no Model" in capsys.readouterr().err
