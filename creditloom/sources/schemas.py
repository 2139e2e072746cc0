"""Declared schemas and required columns of the source tables."""

from __future__ import annotations

APPLICANT_KEY = "sk_id_curr"
LOAN_KEY = "sk_id_prev"
CREDIT_KEY = "sk_id_bureau"
TARGET_COL = "target"
DATASET_COL = "dataset"

# Sentinel for a missing date in the day-offset columns.
MISSING_DATE_SENTINEL = 365243

_APPLICATION_FIELDS = """
    name_contract_type string, code_gender string, flag_own_car string, flag_own_home string,
    cnt_children bigint, amt_income_total double, amt_credit double, amt_annuity double,
    amt_goods_price double, name_income_type string, name_education_type string,
    name_family_status string, occupation_type string, organization_type string,
    days_birth bigint, days_employed bigint, own_car_age double, cnt_fam_members double,
    region_rating bigint, ext_score_1 double, ext_score_2 double, ext_score_3 double,
    home_area_avg double, home_area_mode double, flag_mobile bigint, flag_guarantor bigint,
    cnt_enquiries_year double"""

# Default schemas of the eight input tables. Files with other columns need their own schemas.
DECLARED_SCHEMAS = {
    "application_train": f"sk_id_curr bigint, target int, {_APPLICATION_FIELDS}",
    "application_test": f"sk_id_curr bigint, {_APPLICATION_FIELDS}",
    "bureau": """
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string,
        days_credit bigint, days_credit_enddate double, days_enddate_fact double,
        days_credit_update bigint, amt_credit_sum double, amt_credit_sum_debt double,
        amt_credit_max_overdue double, amt_annuity double, credit_type string""",
    "bureau_balance": "sk_id_bureau bigint, months_balance bigint, status string",
    "previous_application": """
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string,
        name_contract_status string, product_combination string, name_type_suite string,
        flag_online string, amt_credit double, amt_application double, amt_down_payment double,
        amt_annuity double, amt_goods_price double, nflag_insured_on_approval double,
        days_decision bigint, days_first_drawing double, days_first_due double,
        days_last_due_1st_version double, days_last_due double, days_termination double""",
    "pos_cash_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, cnt_instalment double,
        cnt_instalment_future double, sk_dpd bigint, sk_dpd_def bigint, status string""",
    "installments_payments": """
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double,
        num_instalment_number bigint, days_instalment double, days_entry_payment double,
        amt_instalment double, amt_payment double""",
    "credit_card_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, amt_balance double,
        amt_credit_limit_actual double, amt_drawings_atm_current double,
        amt_drawings_current double, amt_drawings_other_current double,
        amt_drawings_pos_current double, cnt_drawings_atm_current double,
        cnt_drawings_current bigint, cnt_drawings_other_current double,
        cnt_drawings_pos_current double, amt_recivable double, amt_total_receivable double,
        sk_dpd bigint, sk_dpd_def bigint, status string""",
}

SOURCE_TABLES = tuple(DECLARED_SCHEMAS)

# Previous applications that an analyst has manually excluded.
OUTLIERS_TABLE = "previous_outliers"
OUTLIERS_SCHEMA = "sk_id_prev bigint"

# Unparsed lines of application files that arrive after the model was trained.
RAW_LINES_TABLE = "application_csv"
RAW_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

PREDICTIONS_SCHEMA = "sk_id_curr bigint, target double"

_APPLICATION_REQUIRED_COLUMNS = "sk_id_curr cnt_children days_employed"

# Columns referenced by name in a cleaning rule or formula. All others are selected by data type.
REQUIRED_COLUMNS = {
    "application_train": f"""{_APPLICATION_REQUIRED_COLUMNS} target code_gender flag_own_car
        amt_income_total name_family_status own_car_age""".split(),
    "application_test": _APPLICATION_REQUIRED_COLUMNS.split(),
    "bureau": """sk_id_bureau sk_id_curr credit_active days_credit days_credit_enddate
        days_enddate_fact days_credit_update amt_credit_sum amt_credit_sum_debt
        amt_credit_max_overdue amt_annuity""".split(),
    "bureau_balance": "sk_id_bureau months_balance status".split(),
    "previous_application": """sk_id_prev sk_id_curr name_contract_status product_combination
        name_type_suite amt_credit amt_application amt_down_payment amt_annuity amt_goods_price
        nflag_insured_on_approval days_first_drawing days_first_due days_last_due_1st_version
        days_last_due days_termination""".split(),
    "pos_cash_balance": """sk_id_prev sk_id_curr months_balance cnt_instalment
        cnt_instalment_future sk_dpd sk_dpd_def""".split(),
    "installments_payments": """sk_id_prev sk_id_curr num_instalment_version
        num_instalment_number days_instalment days_entry_payment amt_instalment
        amt_payment""".split(),
    "credit_card_balance": """sk_id_prev sk_id_curr amt_balance amt_credit_limit_actual
        amt_drawings_atm_current amt_drawings_current amt_drawings_other_current
        amt_drawings_pos_current cnt_drawings_atm_current cnt_drawings_current
        cnt_drawings_other_current cnt_drawings_pos_current amt_recivable amt_total_receivable
        sk_dpd sk_dpd_def""".split(),
    OUTLIERS_TABLE: [LOAN_KEY],
    RAW_LINES_TABLE: "line_id file_name line_no line_text".split(),
}


def validate_required_columns(table: str, columns: list[str]) -> None:
    """Fail fast if a table is missing a required column."""
    missing = [name for name in REQUIRED_COLUMNS.get(table, ()) if name not in columns]
    if missing:
        raise ValueError(f"{table} lacks the required columns {missing}")
