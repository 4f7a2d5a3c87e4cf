from tests.helpers import get_physical_plan, record, rows, values, write_source_parquet
from tidesift.operators.cleaning import normalize_for_load
from tidesift.plans.bootstrap import bootstrap_table
from tidesift.plans.reconcile import find_problems, reconcile_load, repair_load
from tidesift.sources.tables import Tables


def test_reconciliation_classifies_each_discrepancy_type(spark, tmp_path, destination):
    source = write_source_parquet(
        tmp_path / "in", [*map(record, range(7)), record(7, individualCount="0.5")]
    )
    raw_df = spark.read.parquet(source).selectExpr("*", "9L AS dataset_id")
    bootstrap_table(raw_df, destination.target)
    cleaned_df = normalize_for_load(raw_df)
    destination.target.append(cleaned_df.where("row_seq IN (0, 2, 5, 7)"), "sound")
    destination.target.append(
        cleaned_df.where("row_seq = 3").replace("reef", None), "tampered"
    )
    destination.quarantine.append(cleaned_df.where("row_seq IN (1, 2)"), "set aside")
    destination.quarantine.append(
        cleaned_df.where("row_seq = 6").replace("reef", "bay"), "tampered"
    )
    expected_statuses = [
        "loaded",
        "quarantined",
        "repeated",
        "altered",
        "missing",
        "unexpected",
    ]
    report_df = reconcile_load(raw_df.where("row_seq != 5"), destination)
    assert rows(report_df, "first_row_seq", "verdict") == [
        *enumerate(expected_statuses),
        (7, "misplaced"),
    ]
    assert values(report_df.where("verdict = 'altered'"), "n_rows") == [2]


def test_repair_resolves_all_discrepancies_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    source_df, *corrupted_dfs = (
        tables.read(f"archive_{name}") for name in ("delivery", "target", "quarantine")
    )
    first_repair = repair_load(source_df, *corrupted_dfs, str(tmp_path / "first"))
    second_repair = repair_load(
        source_df,
        first_repair.target,
        first_repair.quarantine,
        str(tmp_path / "second"),
    )
    assert len(set(values(first_repair.problems, "verdict"))) == 5
    assert (
        find_problems(source_df, first_repair.target, first_repair.quarantine).count()
        == 0
    )
    for corrupted_df, repaired_df, rerun_df in zip(
        corrupted_dfs, first_repair, second_repair
    ):
        assert corrupted_df.dtypes == repaired_df.dtypes and rows(repaired_df) == rows(
            rerun_df
        )


def test_source_is_cleaned_once_for_target_and_quarantine(spark, tmp_path, destination):
    raw_df = spark.read.parquet(
        write_source_parquet(tmp_path / "in", [record(0)])
    ).selectExpr("*", "9L AS dataset_id")
    bootstrap_table(raw_df, destination.target)
    destination.target.append(normalize_for_load(raw_df), "sound")
    report_df = reconcile_load(raw_df, destination)
    assert get_physical_plan(report_df).count("ArrowEvalPython") == 1
    assert rows(report_df) == [(9, "loaded", 1, 0)]
