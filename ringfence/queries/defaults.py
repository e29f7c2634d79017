"""Default dates and date ranges for the queries."""

from datetime import date

from ringfence.settings import DateRange

LABEL_WINDOW = DateRange(date(2023, 3, 1), date(2023, 3, 31))
SCORED_DAYS = DateRange(date(2023, 4, 1), date(2023, 4, 10))
RUN_DAY = date(2023, 4, 9)
LAST_TAGGED_DAY = date(2023, 4, 7)
