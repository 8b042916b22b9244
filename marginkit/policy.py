"""Run parameters of the net-margin build.

Every business knob of the build lives here, so a change of rebate statuses,
eligibility date or quarantine bounds is a new ``Policy`` value and never a
change to job code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Accepted values of the fact's formula_version column.
COMMERCIAL = "COMMERCIAL_V1"
FINANCIAL = "FINANCIAL_V1"
FORMULA_VERSIONS = (COMMERCIAL, FINANCIAL)

# Clean-supplier sentinel for lines whose spelling maps to no supplier.
NO_MATCH = "NO_MATCH"

DELIVERY = "DELIVERY"

_DATE_FIELDS = ("order_date", "invoice_date")


@dataclass(frozen=True)
class Policy:
    """Validated, immutable parameters of one build.

    rebate_valid_statuses: agreement statuses that allow a rebate, matched exactly.
    rebate_date_field: line date tested against the agreement window.
    margin_lower_bound / margin_upper_bound: inclusive bounds of a plausible margin
        percent; lines outside are quarantined (commercial) or dropped (financial).
    categories, invoiced_status, invoice_cutoff: which landed lines are in scope.
    """

    rebate_valid_statuses: tuple[str, ...] = ("4. In Place", "Expired")
    rebate_date_field: str = "order_date"
    margin_lower_bound: float = -25
    margin_upper_bound: float = 80
    categories: tuple[str, ...] = ("ARTICLE", "RIM", DELIVERY)
    invoiced_status: str = "INVOICED"
    invoice_cutoff: dt.date = field(default=dt.date(2025, 1, 1))

    def __post_init__(self) -> None:
        object.__setattr__(self, "rebate_valid_statuses", tuple(self.rebate_valid_statuses))
        object.__setattr__(self, "categories", tuple(self.categories))
        if isinstance(self.invoice_cutoff, str):
            object.__setattr__(self, "invoice_cutoff", dt.date.fromisoformat(self.invoice_cutoff))
        if self.rebate_date_field not in _DATE_FIELDS:
            raise ValueError(
                f"rebate_date_field must be one of {_DATE_FIELDS}, got {self.rebate_date_field!r}"
            )
        if self.margin_lower_bound > self.margin_upper_bound:
            raise ValueError("margin_lower_bound must not exceed margin_upper_bound")
        if not self.rebate_valid_statuses:
            raise ValueError("rebate_valid_statuses must not be empty")

    def with_changes(self, **changes) -> "Policy":
        """Return a copy with some parameters replaced (validated again)."""
        return replace(self, **changes)


DEFAULT_POLICY = Policy()
