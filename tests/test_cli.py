import json
import shutil

import pytest

from martflow.cli import main
from martflow.registry import all_queries
from martflow.sources.tables import table_path
from martflow.streaming.payments import PaymentTotals
from tests.support import (
    parse_test_time,
    customer,
    order,
    payment,
    product,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        raw_customers=[customer(1, "retail")],
        raw_orders=[order(1, "03-04"), order(2, "03-05")],
        raw_payments=[payment(1, 1, paid_at=parse_test_time("03-04"))],
        raw_products=[product(1)],
    )


@pytest.fixture
def run(warehouse, data_dir, capsys):
    """Provide a CLI runner that uses the test tables and returns the exit code and JSON report."""

    def run_command(command_line):
        exit_code = main(
            [*command_line.split(), "--data", data_dir, "--warehouse", warehouse.root]
        )
        stdout_lines = capsys.readouterr().out.splitlines()
        return exit_code, json.loads(stdout_lines[-1]) if stdout_lines else None

    return run_command


def test_list_shows_every_query_with_description(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in entries if description.endswith(".")] == list(
        all_queries()
    )


def test_run_writes_query_result_to_new_directory(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(["run", "aggregate_metrics", "--data", data_dir, "--output", output_dir])
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 2


def test_maintenance_commands_share_a_warehouse(run):
    assert run("extract")[1]["orders"] == 2
    assert run("load-feeds") == (0, {"orders": 0, "payments": 0})
    assert run("build") == (0, {"n_rows": 2})
    assert run("reload --execution-date 2026-03-04T23:55")[1]["n_rows"] == 1
    assert run("reload --landed --logical-date 2026-03-05")[1]["n_rows"] == 1
    _, report = run("backfill 04-03-2026 05-03-2026 --id a --max-days 1")
    assert report["remaining"] == ["2026-03-05"]
    assert run("refresh") == (0, {"touched": [], "rewritten": []})


def test_loads_are_landed_and_compacted(run, warehouse, capsys):
    assert run("land orders") == run("land orders") == (0, {"n_rows": 2})
    main(["compact", "orders", "--before", "2026-01-02", "--warehouse", warehouse.root])
    assert json.loads(capsys.readouterr().out) == {"rewritten": ["2026-01-01"]}


def test_reload_converts_timezone_aware_logical_date_to_utc(run):
    _, report = run("reload --logical-date 2026-03-05T01:00+03:00")
    assert report["params"] == {"launch_date": "04-03-2026"}


def test_invalid_requests_exit_non_zero_without_report(run):
    assert run("reload") == run("run-sql no_such_id") == (2, None)


def test_rejected_publish_exits_non_zero(run):
    assert run("publish --version 1 --as-of 2026-03-31")[0] == 1
    assert run("publish --version 1 --as-of 2026-03-06")[0] == 0


def test_saved_sql_and_lookups_report_row_counts(run, warehouse, tmp_path):
    sql_path = tmp_path / "statement.sql"
    sql_path.write_text("SELECT * FROM raw_orders WHERE order_id = {{id}}")
    main(["save-sql", "one", str(sql_path), "--warehouse", warehouse.root])
    assert run("run-sql one --param id=2 --table raw_orders")[1]["n_rows"] == 1
    assert run("lookup shops --environment preprod")[1]["n_rows"] == 0


def test_custom_sql_reloads_user_defined_mart_visible_to_lookup(
    run, warehouse, tmp_path
):
    def save_sql(query):
        (tmp_path / "mine.sql").write_text(
            f"-- mine\nINSERT OVERWRITE marts.mine {query}"
        )
        main(
            [
                "save-sql",
                "mine",
                str(tmp_path / "mine.sql"),
                "--warehouse",
                warehouse.root,
            ]
        )

    def reload_partition(day):
        return run(f"reload --id mine --table raw_orders --logical-date 2026-03-0{day}")

    schema = "day date, order_id bigint"
    main(
        [
            "define-mart",
            "marts.mine",
            schema,
            "--day",
            "day",
            "--warehouse",
            warehouse.root,
        ]
    )
    save_sql("SELECT order_id, date(ordered_at) FROM raw_orders")
    assert [reload_partition(day)[1]["n_rows"] for day in (4, 5)] == [1, 1]
    save_sql("SELECT 9, to_date({{launch_date}}, 'dd-MM-yyyy') WHERE false")
    assert reload_partition(4)[1]["n_rows"] == 0
    save_sql("TABLE no_such_table")
    assert reload_partition(5) == (2, None)
    assert collect_sorted_rows(
        warehouse.open_partitioned("marts.mine").read(), "order_id"
    ) == [(2,)]
    assert run("lookup mine")[1]["n_rows"] == 1


def test_stream_once_processes_available_input(run, warehouse, data_dir, tmp_path):
    (tmp_path / "raw_payments").mkdir()
    shutil.copy(table_path(data_dir, "raw_payments"), tmp_path / "raw_payments")
    assert run(f"stream payment_totals --inbox {tmp_path} --once")[0] == 0
    assert collect_sorted_rows(PaymentTotals(warehouse).result(), "n_payments") == [
        (1,)
    ]
