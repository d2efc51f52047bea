"""Bank churn pipeline, from raw CSV ingestion to model registration."""

from modelyard.plans.bank.cleaning import bank_table_cleanup, title_case_surnames
from modelyard.plans.bank.encoding import (
    bank_one_hot,
    bank_training_set,
    encode_with_saved_vocabulary,
    select_k_best,
    surname_category_codes,
)
from modelyard.plans.bank.feature_store import (
    bank_daily_refresh,
    bank_feature_store,
    refresh,
)
from modelyard.plans.bank.ingestion import (
    bank_csv_ingest,
    csv_export_roundtrip,
    csv_line_audit,
    csv_schema_inference,
    golden_table_validation,
    ingest,
    not_null_suite,
    validate_table,
)
from modelyard.plans.bank.training import (
    bank_logistic_coefficients,
    bank_train_and_log,
    bank_train_register_serve,
    train_exit_classifier,
)

__all__ = [
    "bank_csv_ingest",
    "bank_daily_refresh",
    "bank_feature_store",
    "bank_logistic_coefficients",
    "bank_one_hot",
    "bank_table_cleanup",
    "bank_train_and_log",
    "bank_train_register_serve",
    "bank_training_set",
    "csv_export_roundtrip",
    "csv_line_audit",
    "csv_schema_inference",
    "encode_with_saved_vocabulary",
    "golden_table_validation",
    "ingest",
    "not_null_suite",
    "refresh",
    "select_k_best",
    "surname_category_codes",
    "title_case_surnames",
    "train_exit_classifier",
    "validate_table",
]
