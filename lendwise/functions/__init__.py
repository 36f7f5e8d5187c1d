"""Column expressions: everything here runs inside Spark's generated code."""

from lendwise.functions.features import (
    finite,
    indicator,
    loan_label,
    parse_number,
    safe_ratio,
)
from lendwise.functions.losses import clipped_log_loss, sigmoid

__all__ = [
    "clipped_log_loss",
    "finite",
    "indicator",
    "loan_label",
    "parse_number",
    "safe_ratio",
    "sigmoid",
]
