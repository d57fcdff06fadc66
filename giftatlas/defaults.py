"""Default campaign settings, election cycles and legal limits."""

# FIPS codes of the campaign's state and congressional district.
STATE = "36"
DISTRICT = "07"

# Two-year election cycles, identified by their end year.
PREVIOUS_CYCLE = 2018
CURRENT_CYCLE = 2020
CYCLES = (PREVIOUS_CYCLE, CURRENT_CYCLE)

# The conduit committee that forwards earmarked contributions, and the regex for committee ids in its memos.
CONDUIT_ID = "C00401224"
COMMITTEE_ID_PATTERN = "C[0-9]+"

# Maximum lag in days between the conduit's and the recipient's records of the same contribution.
CONDUIT_DELAY_DAYS = 7

# Number of largest contributions that the report lists per donor and cycle.
TOP_GIFTS_COUNT = 5

# Individual contribution limits per candidate, in dollars: per election, and for primary and general combined.
ELECTION_LIMIT = 2800
CYCLE_LIMIT = 5600

# Aggregate amount in dollars above which a campaign must itemize a donor's contributions.
ITEMIZATION_THRESHOLD = 200
