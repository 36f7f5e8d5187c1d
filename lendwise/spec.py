"""The fixed description of a loan record used by every job.

The model reads ten features in a fixed order.  The published scorecards and
all fitted weights use this order, so it must never change.
"""

from __future__ import annotations

from dataclasses import dataclass

# Row key of a listing, and the marker value of a header line left in the data.
KEY = "ListingKey"
FILE = "source_file"

# Loan statuses that count as a good loan (label 1.0); every other text,
# including null, is a bad loan (label 0.0).  Matching is exact.
GOOD_STATUSES = ("Current", "Completed", "FinalPaymentInProgress", "Cancelled")

# Every column of a raw extract, in export order (source_file is added by the
# loader and names the delivered file).
EXTRACT_COLUMNS = (
    "ListingKey", "ListingNumber", "ListingCreationDate", "Term", "LoanStatus",
    "ClosedDate", "BorrowerRate", "ListingCategory", "BorrowerState", "Occupation",
    "EmploymentStatus", "EmploymentStatusDuration", "IsBorrowerHomeowner",
    "CreditScoreRangeLower", "CreditScoreRangeUpper", "CurrentDelinquencies",
    "AmountDelinquent", "DelinquenciesLast7Years", "DebtToIncomeRatio", "IncomeRange",
    "IncomeVerifiable", "StatedMonthlyIncome", "LoanKey", "LoanOriginalAmount",
    "LoanOriginationDate", "LoanOriginationQuarter", "MemberKey", "MonthlyLoanPayment",
    "Investors",
)
RAW_COLUMNS = EXTRACT_COLUMNS + (FILE,)


@dataclass(frozen=True)
class Indicator:
    feature: str
    column: str
    value: str


@dataclass(frozen=True)
class Numeric:
    feature: str
    column: str


@dataclass(frozen=True)
class LoanSpec:
    """Which input columns feed the label and the ten features."""

    key: str = KEY
    status_column: str = "LoanStatus"
    good_statuses: tuple[str, ...] = GOOD_STATUSES
    # 1.0 when the column equals the value exactly, else 0.0.
    indicators: tuple[Indicator, ...] = (
        Indicator("is_homeowner", "IsBorrowerHomeowner", "True"),
        Indicator("is_employed", "EmploymentStatus", "Employed"),
    )
    # Parsed as doubles; the order is the order in which a failure is reported.
    numerics: tuple[Numeric, ...] = (
        Numeric("employment_duration", "EmploymentStatusDuration"),
        Numeric("loan_amount", "LoanOriginalAmount"),
        Numeric("amount_delinquent", "AmountDelinquent"),
        Numeric("delinquencies_7y", "DelinquenciesLast7Years"),
        Numeric("credit_score", "CreditScoreRangeLower"),
        Numeric("monthly_income", "StatedMonthlyIncome"),
        Numeric("debt_to_income", "DebtToIncomeRatio"),
    )
    # ratio feature = numerator feature / denominator feature
    ratio_feature: str = "income_to_amount"
    ratio_numerator: str = "monthly_income"
    ratio_denominator: str = "loan_amount"
    # The model's feature order.
    features: tuple[str, ...] = (
        "is_homeowner", "is_employed", "employment_duration", "loan_amount",
        "amount_delinquent", "delinquencies_7y", "credit_score", "monthly_income",
        "income_to_amount", "debt_to_income",
    )

    @property
    def input_columns(self) -> tuple[str, ...]:
        """The key and the model inputs, in the order they are selected."""
        by_feature = {i.feature: i.column for i in self.indicators}
        by_feature.update({n.feature: n.column for n in self.numerics})
        ordered = [by_feature[f] for f in self.features if f in by_feature]
        return (self.key, self.status_column) + tuple(ordered)

    @property
    def check_order(self) -> tuple[tuple[str, str], ...]:
        """(feature, reported column) in the order failures are reported.

        Numeric inputs come first in their own order, with the ratio placed
        just before the last numeric input (the debt-to-income ratio).
        """
        items = [(n.feature, n.column) for n in self.numerics]
        items.insert(len(items) - 1, (self.ratio_feature, self.ratio_feature))
        return tuple(items)


DEFAULT_SPEC = LoanSpec()
FEATURES = DEFAULT_SPEC.features

# Split weights by hash bucket out of 10,000: below 8000 train, below 9000
# validation, the rest test.
SPLIT_BUCKETS = 10000
SPLIT_BOUNDS = (("train", 8000), ("validation", 9000), ("test", 10000))
DEFAULT_SEED = 42

# Scores are clipped to [EPS, 1 - EPS] before taking logarithms.
LOG_LOSS_EPS = 1e-15
