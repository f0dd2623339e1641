"""End-to-end CLI tests, from message ingestion to summary table retention."""

import json

import pytest

from milepost.cli import main
from milepost.sources.tables import Table
from tests.rows import EPOCH, timestamp_at, message, payload, values


def run(command: str, *args: str, **options) -> None:
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    main([command, *args, *flags])


def test_ingest_output_feeds_window_aggregation(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landed"
    envelopes = tmp_path / "envelopes"
    table = tmp_path / "summaries"
    landing_dir.mkdir()
    lines = (
        json.dumps(message(n, payload(n)), default=lambda t: t.isoformat())
        for n in range(12)
    )
    (landing_dir / "messages.json").write_text("\n".join(lines))

    def get_job_paths(job: str) -> dict:
        return {name: tmp_path / job / name for name in ("quarantine", "checkpoint")}

    targets = {"raw": tmp_path / "raw", "envelopes": envelopes}
    run(
        "ingest",
        source=landing_dir,
        format="json",
        **targets,
        **get_job_paths("ingest"),
    )
    run("aggregate", source=envelopes, table=table, **get_job_paths("aggregate"))
    run("rewrite", table=table, day="2025-03-08")
    run("export", "summaries", table=table, output=tmp_path / "documents")
    assert spark.read.text(str(tmp_path / "documents")).count() == 2
    run(
        "history",
        table=table,
        start="2025-03-08",
        end="2025-03-09",
        output=tmp_path / "slice",
    )
    history = spark.read.parquet(str(tmp_path / "slice"))
    assert values(history, "ts_unix", "payload.count") == [
        (EPOCH + 110, 10),
        (EPOCH + 120, 2),
    ]

    run("retention", table=table, as_of="2025-03-12")
    assert capsys.readouterr().out == "expired 2025-03-08\n"
    assert not any(table.rglob("*.parquet"))


@pytest.mark.parametrize("as_array", [False, True])
def test_imported_registry_is_listed_and_exported_without_private_keys(
    spark, tmp_path, as_array
):
    # Fake private key, used to verify that it is not written to any output.
    key = {"private_key": "made-up-key"}
    last_connection = "2025-03-08T01:00:00.5+01:00"
    unset_ts = "0001-01-01T00:00:00Z"
    status = {
        "connected": True,
        "last_connection": last_connection,
        "last_disconnection": unset_ts,
    }
    documents = [
        {"id": "van", "name": " Öl ", "status": status, **key},
        {"_id": "bus", **key},
        key,
    ]
    lines = [*map(json.dumps, documents), json.dumps({"id": "cut", **key})[:-1]]
    export_path = tmp_path / "export.json"
    output_dir = tmp_path / "out"
    export_path.write_text(
        json.dumps([*documents, 7], indent=1) if as_array else "\n".join(lines)
    )

    tables = {name: output_dir / name for name in ("registry", "status")}
    run(
        "import-devices",
        export=export_path,
        quarantine=output_dir / "quarantine",
        **tables,
    )
    run("listing", table=output_dir / "listing", **tables)
    run(
        "export", "endpoints", table=tables["registry"], output=output_dir / "endpoints"
    )
    run("export", "status-cache", table=tables["status"], output=output_dir / "cache")

    listing = (
        Table(spark, str(output_dir / "listing"))
        .read()
        .select("dev_id", "device_name", "status.*")
    )
    assert values(listing, *listing.columns) == [
        ("bus", "", False, None, None, ""),
        ("van", " Öl ", True, timestamp_at(0.5), None, ""),
    ]
    assert values(Table(spark, str(output_dir / "quarantine")).read(), "reason") == [
        "json",
        "no_id",
    ]
    assert [
        spark.read.text(str(output_dir / name)).count()
        for name in ("endpoints", "cache")
    ] == [4, 2]
    assert not any(
        b"made-up" in path.read_bytes() for path in output_dir.rglob("part-*")
    )


# In these commands, <name is a placeholder for an input and >name for a new output directory.
JOB_COMMANDS = [
    "ingest --source <messages --raw >table --log >log --quarantine >failed --checkpoint >state",
    "watch connectivity --source <connection_events --table >table --checkpoint >state",
    "deadline --source <telemetry --table >table --late >late --checkpoint >state",
    "low-watermark --source <telemetry --table >table --log >log --late >late --checkpoint >state",
    "custom-windows milepost.operators.window_aggregates:PrevailingStatus --source <telemetry"
    " --table >table --checkpoint >state",
    "tamper --reports <telemetry --events <connection_events --table >table --checkpoint >state",
    "admit --source <messages --devices <devices --admitted >in --refused >out --checkpoint >state",
    "relay --requests <api_requests --devices <devices --landing >in --refused >table",
    "ingress --messages <messages --requests <api_requests --devices <devices --tables >all",
    "backfill --messages <messages --archive <telemetry --raw >table",
    "registry devices --seed <devices --changes <registry_changes --table >table",
    "device-history --seed <devices --changes <registry_changes --reports <telemetry --table >all",
    "routes --plans <route_plans --addresses <geocode_replies --table >table --quarantine >failed",
    "reports --samples <gps_samples --devices <devices --table >table --period-ms 500",
    "archive --source <telemetry --table >table",
]


@pytest.mark.parametrize("line", JOB_COMMANDS, ids=lambda line: line.split()[0])
def test_each_job_runs_from_cli(spark, small_fleet, tmp_path, line):
    path_templates = {"<": f"{small_fleet}/{{}}.*", ">": f"{tmp_path}/{{}}"}
    main(
        [
            path_templates[arg[0]].format(arg[1:]) if arg[0] in path_templates else arg
            for arg in line.split()
        ]
    )
    targets = [arg[1:] for arg in line.split() if arg[0] == ">" and arg != ">state"]
    assert all(any((tmp_path / target).rglob("*.parquet")) for target in targets)


def test_searchable_ingest_with_ledger_feeds_window_aggregation(
    spark, small_fleet, tmp_path
):
    def run_and_read(command: str, *args: str, **options):
        run(command, *args, output=tmp_path / f"{command}-result", **options)
        return spark.read.parquet(str(tmp_path / f"{command}-result"))

    def get_job_paths(job: str) -> dict:
        return {name: tmp_path / job / name for name in ("quarantine", "checkpoint")}

    raw, log, ledger, table, clustered_table = (
        tmp_path / f"table-{n}" for n in range(5)
    )
    messages = f"{small_fleet}/messages.*"
    run(
        "ingest",
        "--searchable",
        source=messages,
        raw=raw,
        log=log,
        ledger=ledger,
        **get_job_paths("ingest"),
    )
    stored_count = Table(spark, str(raw)).read().count()
    assert sum(values(run_and_read("ledger", table=ledger), "n_stored")) == stored_count
    assert (
        0
        < run_and_read("search", "speed", table=raw, where="number_value > 40").count()
        < stored_count
    )

    run(
        "aggregate",
        log=log,
        start="earliest",
        table=table,
        **get_job_paths("aggregate"),
    )
    run("cluster", source=table, table=clustered_table, files=4)
    tagged_count = Table(spark, str(table)).read().filter("tag = 'd'").count()
    assert (
        run_and_read("history", table=clustered_table, tag="d").count()
        == tagged_count
        > 0
    )


def test_queries_are_listed_and_run_by_name(spark, small_fleet, capsys):
    run("list")
    assert "route_stats" in capsys.readouterr().out
    run("query", "route_stats", data=small_fleet)
    assert "speeding_windows" in capsys.readouterr().out


def test_missing_table_exits_with_clear_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("retention", table=tmp_path / "absent")
    assert "no table at" in capsys.readouterr().err
