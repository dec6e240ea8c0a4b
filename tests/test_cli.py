import json
import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from hubweave import cli
from hubweave.sources.store import open_store
from tests.samples import PARTNER_HIERARCHY, account, client, price
from tests.support import bag


def test_options_are_derived_from_job_parameters():
    parse = cli.build_parser().parse_args
    backfill_args = parse(
        "backfill-missed-updates --data-dir in --first-day 2024-02-01".split()
    )
    assert (backfill_args.first_day, backfill_args.hub_dir) == (date(2024, 2, 1), None)
    assert parse(
        "approx-price-quantiles --data-dir in --percents 5 95".split()
    ).percents == [5, 95]
    load_args = parse("feed-a-load --data-dir in --run-time 2024-02-01T03:00".split())
    assert load_args.run_time == datetime(2024, 2, 1, 3)
    with pytest.raises(SystemExit):
        parse("load --data-dir in --hub-dir hub".split())


def test_save_option_writes_result_as_parquet(spark, deliver, tmp_path):
    data_dir = deliver(
        partners=[*PARTNER_HIERARCHY, price("Web", 3)], a_users=[account("u")]
    )
    cli.main(
        ["--save", str(tmp_path / "out"), "plan-price-listing", "--data-dir", data_dir]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().line == "t1 - u,Web,3.00"


def test_stream_processes_available_landing_files(spark, deliver, tmp_path):
    data_dir = deliver(a_users=[account("u"), account("v")])
    landing_dir = tmp_path / "landing"
    (landing_dir / "a_users").mkdir(parents=True)
    shutil.copy(f"{data_dir}/a_users.parquet", landing_dir / "a_users")
    path_options = (
        f"--data-dir {data_dir} --landing {landing_dir} --target {tmp_path / 'live'}"
    )
    cli.main(f"stream --job daily-changes {path_options} --run-time 2024-02-01".split())

    counts_df = open_store(spark, str(tmp_path / "live")).read("live.daily_changes")
    assert bag(counts_df, "change_day", "changes") == Counter([(date(2024, 1, 30), 2)])


def test_maintenance_commands(spark, tmp_path, capsys):
    store = open_store(spark, str(tmp_path))
    store.create({"s.t": spark.range(2)})
    store.append("s.t", spark.range(1))
    cli.main(f"rewrite --store {tmp_path} --table s.t".split())
    rewritten = open_store(spark, str(tmp_path)).tables["s.t"]
    assert (len(rewritten.parts), rewritten.rows) == (1, 3)

    cli.main(f"unused-folders --store {tmp_path}".split())
    assert len(capsys.readouterr().out.split()) == 2
    cli.main(
        f"expired-files --areas {tmp_path} --patterns %.json --run-time 9999-01-01".split()
    )
    assert capsys.readouterr().out.count(".json") == 3
    cli.main(f"space-usage --areas {tmp_path} --quota-gib 0".split())
    assert "true" in capsys.readouterr().out


def test_load_with_keep_going_still_raises_on_failed_steps(spark, deliver, tmp_path):
    data_dir = deliver()
    Path(data_dir, "b_holdings.parquet").unlink()
    load_command = (
        f"load --data-dir {data_dir} --hub-dir {tmp_path / 'hub'} --run-time 2024-02-01"
    )
    with pytest.raises(RuntimeError, match="4 of 7 steps failed"):
        cli.main(f"{load_command} --feeds b --keep-going".split())


def test_load_export_and_import_with_schema_remap(spark, deliver, tmp_path, capsys):
    def run_cli(command):
        cli.main(command.split())
        return capsys.readouterr().out

    data_dir = deliver(b_customers=[client("c"), client("own")])
    time_option = "--run-time 2024-02-01T03:00"
    hub_dir = tmp_path / "hub"
    codes_path = tmp_path / "codes.json"
    target_dir = tmp_path / "copy"
    codes_path.write_text(json.dumps({"tenant": "managed", "house_account": "own"}))

    audit = run_cli(
        f"load --data-dir {data_dir} --hub-dir {hub_dir} {time_option} --feeds b --codes {codes_path}"
    )
    assert "b_load_customers" in audit and "a_load_servers" not in audit
    snapshot = run_cli(
        f"export --source {hub_dir} --schema hub --folder {tmp_path} {time_option}"
    ).split()[1]
    assert snapshot == f"{tmp_path}/hub_exp_20240201_0300"

    import_command = (
        f"import --snapshot {snapshot} --target {target_dir} --remap hub:dev"
    )
    assert (
        "dev.customer" in run_cli(f"{import_command} --preview")
        and not target_dir.exists()
    )
    run_cli(import_command)
    customers_df = open_store(spark, str(target_dir)).read("dev.customer")
    assert bag(customers_df, "customer_userid", "export_group_id", "ins_dt") == Counter(
        [("c", "managed", datetime(2024, 2, 1, 3))]
    )
