"""Reconcile ticket orders with their barcodes on Spark."""

from tallygate.errors import (
    ConfigError,
    EmptyInputError,
    InputError,
    StorageError,
    TallygateError,
)
from tallygate.operators.validation import (
    Validation,
    validate_not_null,
    validate_unique,
)
from tallygate.plans.customers.imports import import_customers
from tallygate.plans.reconciliation.published import import_lists
from tallygate.plans.reconciliation.run import (
    Reconciliation,
    RunReport,
    reconcile,
    reconcile_files,
)
from tallygate.session import build_session
from tallygate.sources.csv_files import read_csv
from tallygate.sources.folders import workspace

__all__ = [
    "ConfigError",
    "EmptyInputError",
    "InputError",
    "Reconciliation",
    "RunReport",
    "StorageError",
    "TallygateError",
    "Validation",
    "build_session",
    "import_customers",
    "import_lists",
    "read_csv",
    "reconcile",
    "reconcile_files",
    "validate_not_null",
    "validate_unique",
    "workspace",
]
