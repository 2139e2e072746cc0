"""Test that approximate jobs stay within their error bounds of the exact SQL results."""

from creditloom.jobs import audits, screening, sql
from tests.support import run_sql


def run_reference_query(query, input_dir, keys):
    rows = run_sql(sql.inline_dependencies(query), input_dir).to_pylist()
    return {tuple(row[key] for key in keys): row for row in rows}


def collect_by_key(df, keys):
    return {tuple(row[key] for key in keys): row for row in df.collect()}


def test_applicant_medians_are_within_one_percent_rank_error(spark, odd_dir):
    keys = ["sk_id_curr", "name_contract_status", "column_name"]
    query = """
        SELECT sk_id_curr, name_contract_status, column_name, list(text::DOUBLE) AS known
        FROM ${cells_of_previous_clean}
        WHERE name_contract_status IN ('Approved', 'Refused') AND text IS NOT NULL
          AND data_type != 'VARCHAR' AND column_name NOT LIKE 'sk_id%'
        GROUP BY ALL"""
    expected = run_reference_query(query, odd_dir, keys)
    actual = collect_by_key(audits.approx_applicant_medians(spark, odd_dir), keys)
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        values = expected[key]["known"]
        assert row.n == len(values) and row.approx_median in values
        assert sum(value < row.approx_median for value in values) <= 0.51 * row.n
        assert sum(value > row.approx_median for value in values) <= 0.51 * row.n


def test_distinct_counts_are_within_five_percent(spark, large_dir):
    keys = ["table_name", "column_name"]
    query = """
        SELECT table_name, column_name, count(text) AS n, count(DISTINCT text) AS different
        FROM ${source_cells} GROUP BY ALL"""
    expected = run_reference_query(query, large_dir, keys)
    actual = collect_by_key(audits.approx_distinct_profile(spark, large_dir), keys)
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        exact_distinct = expected[key]["different"]
        assert row.approx_distinct <= row.n_present == expected[key]["n"]
        assert abs(row.approx_distinct - exact_distinct) <= 0.05 * exact_distinct


def test_feature_quartiles_are_within_one_percent_rank_error(spark, odd_dir):
    keys = ["feature", "target"]
    query = """SELECT feature, target, list(finite) AS known FROM ${matrix_cells}
                   WHERE dataset = 'train' AND finite IS NOT NULL GROUP BY ALL"""
    expected = run_reference_query(query, odd_dir, keys)
    actual = collect_by_key(screening.approx_feature_quartiles(spark, odd_dir), keys)
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        values = expected[key]["known"]
        assert row.n == len(values) and list(row[3:]) == sorted(row[3:])
        for p, quartile in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert (
                sum(value < quartile - 1e-6 for value in values) <= (p + 0.01) * row.n
            )
            assert (
                sum(value > quartile + 1e-6 for value in values) <= (1.01 - p) * row.n
            )


def test_correlated_pairs_have_full_recall_and_few_false_positives(spark, odd_dir):
    keys = ["feature_a", "feature_b"]
    expected = run_reference_query(
        "SELECT * FROM ${correlated_feature_pairs}", odd_dir, keys
    )
    actual = collect_by_key(screening.approx_correlated_pairs(spark, odd_dir), keys)
    assert expected.keys() <= actual.keys()
    assert len(actual) < 1.15 * len(expected)
