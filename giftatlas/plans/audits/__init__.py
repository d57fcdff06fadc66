"""Audit jobs for double-counted, dropped, refunded and over-limit gifts."""

from giftatlas.plans.audits.compliance import match_refunds, over_limit_donors
from giftatlas.plans.audits.conduit import conduit_double_counts, conduit_memo_audit
from giftatlas.plans.audits.coverage import dropped_gift_audit, source_key_profile
from giftatlas.plans.audits.overcounts import net_donor_totals

__all__ = [
    "match_refunds",
    "over_limit_donors",
    "conduit_double_counts",
    "conduit_memo_audit",
    "dropped_gift_audit",
    "source_key_profile",
    "net_donor_totals",
]
