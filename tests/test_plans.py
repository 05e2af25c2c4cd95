"""Plan shape: no Python evaluation in the jobs, and profiles that stay one aggregate however wide."""

import pytest

from tabsift.operators import profile
from tabsift.operators.impute import fill_value_table
from tabsift.plans import extract_jobs, table_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    table_jobs.clean_table, table_jobs.baseline_table, table_jobs.category_profile, table_jobs.most_frequent,
    table_jobs.label_rate_by_category, table_jobs.impute_fill_values, extract_jobs.csv_scan,
    extract_jobs.extract_file_inventory, extract_jobs.null_profile_by_source,
])
def test_no_python_in_plan(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES), text[:2000]


def wide(spark, n_cols: int):
    cols = [f"c{i}" for i in range(n_cols)]
    rows = [tuple(None if (r + i) % 7 == 0 else str((r * i) % 5) for i in range(n_cols)) for r in range(50)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)), cols


@pytest.mark.parametrize("n_cols", [3, 30])
def test_profiles_are_one_aggregate_whatever_the_width(spark, n_cols):
    df, cols = wide(spark, n_cols)
    null_plan = plan_text(profile.null_profile(df))
    assert null_plan.count("Exchange") == 1
    freq_plan = plan_text(profile.category_profile(df, cols))
    assert freq_plan.count("Exchange hashpartitioning") == 1
    fills = fill_value_table(df, {c: ("mode" if i == 0 else "mean" if i == 1 else "max") for i, c in enumerate(cols)})
    # one scan each for the fixed-width aggregate, the text maxima and the mode counts
    assert plan_text(fills).count("Scan") <= 3


def test_equal_rows_are_looked_for_in_small_splits(spark):
    from tabsift.plans.cleaning import labelled_distinct
    from tabsift.plans.spec import ColumnRoles

    roles = ColumnRoles(("id", "x", "y"), "id", "y", (), ("x",))
    rows = spark.createDataFrame([("1", "a", "n"), ("2", "a", "n"), ("3", "b", None)], "id string, x string, y string")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for given, expected in {"128MB": str(16 << 20), "1g": str(16 << 20), "134217728b": str(16 << 20), "4m": "4m"}.items():
            spark.conf.set(setting, given)
            assert [tuple(r) for r in labelled_distinct(rows, roles).collect()] == [("a", "n")]
            assert spark.conf.get(setting) == expected
    finally:
        spark.conf.set(setting, before)


def test_tasks_that_look_for_equal_rows_get_few_shuffled_bytes(spark):
    from tabsift.plans.cleaning import labelled_distinct
    from tabsift.plans.spec import ColumnRoles

    roles = ColumnRoles(("id", "x", "y"), "id", "y", (), ("x",))
    rows = spark.createDataFrame([("1", None, "n"), ("2", None, "n"), ("3", "b", None)], "id string, x string, y string")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    try:
        for given, expected in {"64MB": str(8 << 20), "1m": "1m"}.items():
            spark.conf.set(setting, given)
            assert [tuple(r) for r in labelled_distinct(rows, roles).collect()] == [(None, "n")]
            assert spark.conf.get(setting) == expected
    finally:
        spark.conf.set(setting, before)
