"""Jobs for the donor report, its intermediate stages and its individual steps."""

from giftatlas.plans.report.republish import republish_report_from_filings
from giftatlas.plans.report.rollup import (
    donor_rollup,
    donor_rollup_all_districts,
    donor_rollup_any_cycle,
)
from giftatlas.plans.report.stages import (
    campaign_totals,
    collapse_contacts,
    collapse_voters,
    cycle_summary,
    district_gifts,
    donor_name_keys,
    reattribute,
    top_k_gifts,
)

__all__ = [
    "donor_rollup",
    "donor_rollup_any_cycle",
    "donor_rollup_all_districts",
    "republish_report_from_filings",
    "reattribute",
    "district_gifts",
    "cycle_summary",
    "top_k_gifts",
    "donor_name_keys",
    "collapse_voters",
    "collapse_contacts",
    "campaign_totals",
]
