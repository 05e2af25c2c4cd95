"""Each job against its reference SQL, on a small scale and on the odd-rows copy."""

import pytest

from tabsift.plans import extract_jobs, study_jobs, table_jobs
from tabsift.plans.oracles import oracle_queries
from compare import assert_same_rows, duck_rows

JOBS = {
    "null_profile_raw": table_jobs.null_profile_raw,
    "null_profile_cleaned": table_jobs.null_profile_cleaned,
    "null_profile_baseline": table_jobs.null_profile_baseline,
    "select_columns": table_jobs.select_columns,
    "drop_columns": table_jobs.drop_columns,
    "drop_unlabeled": table_jobs.drop_unlabeled,
    "drop_empty_rows": table_jobs.drop_empty_rows,
    "drop_incomplete_rows": table_jobs.drop_incomplete_rows,
    "cast_numeric": table_jobs.cast_numeric,
    "filter_below": table_jobs.filter_below,
    "fill_constant": table_jobs.fill_constant,
    "impute_max": table_jobs.impute_max,
    "impute_mean": table_jobs.impute_mean,
    "impute_mode": table_jobs.impute_mode,
    "impute_fill_values": table_jobs.impute_fill_values,
    "fill_impact": table_jobs.fill_impact,
    "deduplicate": table_jobs.deduplicate,
    "column_max": table_jobs.column_max,
    "column_mean": table_jobs.column_mean,
    "value_counts": table_jobs.value_counts,
    "value_counts_sorted": table_jobs.value_counts_sorted,
    "most_frequent": table_jobs.most_frequent,
    "category_profile_raw": table_jobs.category_profile_raw,
    "category_profile": table_jobs.category_profile,
    "unparsable_numeric_values": table_jobs.unparsable_numeric_values,
    "clean_table": table_jobs.clean_table,
    "baseline_table": table_jobs.baseline_table,
    "contract_counts_cleaned": table_jobs.contract_counts_cleaned,
    "cleaning_stage_counts": table_jobs.cleaning_stage_counts,
    "senior_counts_around_filter": table_jobs.senior_counts_around_filter,
    "label_rate_by_category": table_jobs.label_rate_by_category,
    "index_categories": study_jobs.index_categories,
    "index_identifier": study_jobs.index_identifier,
    "with_label_index": study_jobs.with_label_index,
    "assemble": study_jobs.assemble_measures,
    "corr_numeric": study_jobs.corr_numeric,
    "corr_numeric_pairs": study_jobs.corr_numeric_pairs,
    "corr_categorical": study_jobs.corr_categorical,
    "corr_categorical_pairs": study_jobs.corr_categorical_pairs,
    "auc_prediction": study_jobs.auc_prediction,
    "auc_probability": study_jobs.auc_probability,
    "extract_file_inventory": extract_jobs.extract_file_inventory,
    "one_hot": study_jobs.one_hot_contract_payment,
    "encode_onehot": study_jobs.encode_onehot,
    "encode_ordinal": study_jobs.encode_ordinal,
    "feature_slot_map": study_jobs.feature_slot_map,
    "standardise_categories": table_jobs.standardise_categories,
    "fill_from_same_account": table_jobs.fill_from_same_account,
    "duplicate_accounts": table_jobs.duplicate_accounts,
    "current_subscribers": extract_jobs.current_subscribers,
}


def test_every_oracle_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(JOBS[name](spark, folder), duck_rows(folder, oracle_queries()[name]))
