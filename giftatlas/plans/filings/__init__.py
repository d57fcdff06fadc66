"""Plans for ingesting, screening and updating filings."""

from giftatlas.plans.filings.corrections import (
    latest_amendments,
    merge_contribution_updates,
    refresh_donor_totals,
)
from giftatlas.plans.filings.loading import load_filing_lines
from giftatlas.plans.filings.screening import screen_contributions

__all__ = [
    "merge_contribution_updates",
    "refresh_donor_totals",
    "latest_amendments",
    "load_filing_lines",
    "screen_contributions",
]
