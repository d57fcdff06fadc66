"""Build the donor report: per-cycle giving enriched with voter records, contact records and campaign totals."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from giftatlas.defaults import CONDUIT_ID, CURRENT_CYCLE, CYCLES, TOP_GIFTS_COUNT
from giftatlas.functions.people import campaign_key, contact_key, voter_key
from giftatlas.operators.collapse import (
    campaign_totals,
    collapse_contacts,
    collapse_voters,
    enrich,
    filter_keys_by_zip,
)
from giftatlas.operators.gifts import GIFT_COLUMNS, to_donor_gifts, filter_by_zips
from giftatlas.operators.skew import materialize_if_large
from giftatlas.operators.summary import pivot_cycles, cycle_summary


class ReportSources(NamedTuple):
    """Report inputs. Contributions and committees cover all cycles, identified by a ``cycle`` column."""

    contributions: DataFrame
    committees: DataFrame
    voters: DataFrame
    contacts: DataFrame
    campaign_donations: DataFrame


@dataclass(frozen=True)
class ReportOptions:
    """Options that control the report's contents.

    ``anchor`` is the cycle whose donors are included; ``None`` includes donors from any cycle. Employment is
    listed once per gift, except in the ``distinct_employment`` cycles, where it is deduplicated.
    """

    cycles: Sequence[int] = CYCLES
    anchor: int | None = CURRENT_CYCLE
    listed_gifts: int = TOP_GIFTS_COUNT
    distinct_employment: Collection[int] = (CURRENT_CYCLE,)
    conduit_id: str = CONDUIT_ID

    @classmethod
    def for_cycles(
        cls,
        *,
        cycles: Sequence[int] = CYCLES,
        listed_gifts: int = TOP_GIFTS_COUNT,
        conduit_id: str = CONDUIT_ID
    ) -> "ReportOptions":
        """Return the standard options for ``cycles``, treating the latest as the current cycle."""
        return cls(tuple(cycles), max(cycles), listed_gifts, (max(cycles),), conduit_id)


DEFAULT_OPTIONS = ReportOptions()


def build_donor_report(
    sources: ReportSources,
    zips: DataFrame | None,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return one row per donor, unsorted, for the ``zip_code`` values in ``zips``, or nationwide if it is ``None``."""
    gifts = to_donor_gifts(sources.contributions, options.conduit_id)
    voters = sources.voters
    contacts = sources.contacts
    donations = sources.campaign_donations
    if zips is not None:
        # A district is a small fraction of the data, so materialize it to scan the contributions only once.
        gifts = materialize_if_large(
            filter_by_zips(gifts, zips).select(*GIFT_COLUMNS, "zip_code"),
            "district-gifts",
        )
        voters = filter_keys_by_zip(voters, voter_key(), zips)
        contacts = filter_keys_by_zip(contacts, contact_key(), zips)
        donations = filter_keys_by_zip(donations, campaign_key(), zips)
    summary = cycle_summary(
        gifts, sources.committees, options.listed_gifts, options.distinct_employment
    )
    donors = pivot_cycles(summary, options.cycles, options.anchor)
    return enrich(
        donors,
        collapse_voters(voters),
        collapse_contacts(contacts),
        campaign_totals(donations),
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by total given to the campaign, descending, with donors who never gave to it last."""
    return report.orderBy(desc_nulls_last("total_to_candidate"), "person_key")
