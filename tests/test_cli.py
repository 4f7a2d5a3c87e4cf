import pytest

from tests.helpers import DELIVERY_SCHEMA, record, rows, values, write_source_parquet
from tidesift import cli
from tidesift.plans.replay import recovered_table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, with ``@`` expanded to ``tmp_path``, and returns its stdout."""
    write_source_parquet(
        tmp_path / "in", [record(1), record(2, individualCount="0.5"), record(3)]
    )

    def run_command(command_line: str) -> str:
        cli.main([arg.replace("@", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


def test_load_then_report_and_replay(spark, run, tmp_path):
    stdout = run(
        "load @/in --target-folder @/table --quarantine @/bad --metrics-log @/log --chunk-size 2"
    )
    assert "complete: 1 rows loaded, 2 quarantined" in stdout
    assert values(spark.read.parquet(str(tmp_path / "table")), "row_seq") == [3]
    run("report @/log @/charts")
    assert len(list((tmp_path / "charts").iterdir())) == 6
    assert "1 records recovered, 1 lines unusable" in run("replay @/bad @/replayed")
    assert set(DELIVERY_SCHEMA.names) < set(
        recovered_table(spark, f"{tmp_path}/replayed/recovered").read().columns
    )
    run("inventory @/bad @/listed")
    assert rows(
        spark.read.parquet(str(tmp_path / "listed")), "chunk_id", "n_records"
    ) == [(0, 2)]


def test_repair_reports_fixed_discrepancies(run, awkward_dir):
    table_paths = " ".join(
        f"{awkward_dir}/archive_{name}.parquet"
        for name in ("delivery", "target", "quarantine")
    )
    assert "altered" in run(f"repair {table_paths} @/mended")


def test_merge_and_export(run, tmp_path):
    assert "2 records added" in run(
        "merge @/in @/records --name dump --delivery-no 0 --quarantine @/bad"
    )
    run("export @/in @/files --columns record_id geometry")
    exported_tsv = "".join(
        file.read_text() for file in (tmp_path / "files").glob("*.tsv")
    )
    assert exported_tsv == "1\tPOINT (1 2)\n3\tPOINT (1 2)\n"


def test_builtin_queries_have_docstrings_and_query_command_runs(run, awkward_dir):
    assert all(query.__doc__ for query in cli.discover_queries().values())
    assert "rows_quarantined" in run(f"query {awkward_dir} load_totals")
