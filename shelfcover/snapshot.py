"""Default parameters for the built-in queries.

They describe a point-in-time snapshot of a source table directory, so results are reproducible.
Each query accepts keyword arguments that override these dates and policies.
"""

from datetime import date, datetime, timedelta

from shelfcover.policy import Policy, Thresholds

RUN_TIME = datetime(2025, 3, 10, 18)
RUN_DATE = RUN_TIME.date()

# The previous run, used as the baseline for incremental queries.
PREVIOUS_RUN_TIME = datetime(2025, 3, 3)

LOAD_TIMES = (RUN_TIME, RUN_TIME + timedelta(days=1))
FRESHNESS_CHECK_TIMES = tuple(RUN_TIME.replace(hour=hour) for hour in (12, 16, 20))

BACKFILL_START = date(2025, 2, 22)
BACKFILL_END = date(2025, 2, 28)

# Start dates of the holdout weeks used to evaluate the trained models.
FORECAST_START = date(2025, 3, 2)
RISK_START = date(2025, 2, 23)

# Candidate policy to compare with the current one: narrower bands, plus Coastal Region thresholds.
_PROPOSED_THRESHOLDS = Thresholds(critical=7, excess=21, target=21, skip=14)
PROPOSED_POLICY = Policy(
    {
        "Central Warehouse": _PROPOSED_THRESHOLDS,
        "Metro Region": _PROPOSED_THRESHOLDS,
        "Coastal Region": _PROPOSED_THRESHOLDS,
        "Remote Region": Thresholds(critical=14, excess=45, target=45, skip=40),
    }
)
