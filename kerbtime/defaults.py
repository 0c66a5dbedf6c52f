"""Default date and route parameters for the named queries."""

from datetime import UTC, date, datetime

TRUNK_ROUTE = "X1"

# The default nightly run, which is also the first run whose log includes the added ping fields.
RUN_TIME = datetime(2026, 5, 13, 20, tzinfo=UTC)
# Consecutive nightly loads of the raw log. The second adds the new ping fields to the schema.
MAINTENANCE_RUN_TIMES = tuple(
    datetime(2026, 5, day, 20, tzinfo=UTC) for day in range(13, 19)
)
# Load-time cutoffs that split the log into batches, and between the first and second mart runs.
POSITION_BATCH_CUTOFFS = (
    datetime(2026, 5, 8, tzinfo=UTC),
    datetime(2026, 5, 11, tzinfo=UTC),
)
FIRST_MART_RUN = datetime(2026, 5, 9, tzinfo=UTC)

FRESHNESS_CHECK_TIMES = tuple(
    datetime(2026, 5, day, 6, tzinfo=UTC) for day in (13, 14, 15)
)
SERVICE_DATES = (date(2026, 5, 3), date(2026, 5, 12))
DASHBOARD_DATES = (date(2026, 5, 5), date(2026, 5, 11))
DASHBOARD_SELECTIONS = {"all": None, "trunk": (TRUNK_ROUTE,)}

# Journeys start at 07:00 on a Wednesday.
JOURNEY_DATE = date(2026, 5, 6)
JOURNEY_START_SECOND = 25_200

# Train/test split: models train on earlier dates and predict from this date onwards.
FIRST_UNSEEN_DATE = date(2026, 5, 10)
