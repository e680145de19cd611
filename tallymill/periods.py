"""Default months and run times for the entry points.

They cover accounting periods through June 2024. The CLI instead uses the current time or requires
explicit values.
"""

from datetime import datetime

# The first and the last closed month.
FIRST_MONTH = "2022-07"
LAST_MONTH = "2024-06"

# Months for reconciliation and receivables aging.
RECONCILED_MONTH = "2024-01"
AGING_MONTH = "2024-05"

# Cutoff months for model backtests, each early enough for its outcomes to be known.
CHURN_MONTH = "2024-03"
LATE_PAYMENT_MONTH = "2024-04"
FORECAST_MONTH = "2024-05"

# Daily run times (19:00 UTC): several at month end and one during a month.
END_OF_MARCH = datetime(2024, 3, 31, 19)
END_OF_APRIL = datetime(2024, 4, 30, 19)
END_OF_MAY = datetime(2024, 5, 31, 19)
EARLY_JUNE = datetime(2024, 6, 3, 19)
END_OF_JULY = datetime(2024, 7, 31, 19)

# Month-end snapshot runs for January and February, with two manual reruns between them.
SNAPSHOT_RUNS = (
    datetime(2024, 1, 31, 17),
    datetime(2024, 2, 5, 3),
    datetime(2024, 2, 20, 3),
    datetime(2024, 2, 29, 17),
)

# Balance report runs for the last quarter, each six hours after month-end close.
REPORT_RUNS = (
    datetime(2024, 4, 30, 23),
    datetime(2024, 5, 31, 23),
    datetime(2024, 6, 30, 23),
)
