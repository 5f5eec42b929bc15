"""Default parameters of a fare run.

Each value can be overridden per call; these are the values used when a run
request leaves the override empty.
"""

from decimal import Decimal

# Largest absolute gap between the reported total and base plus tax (BDT)
# that still counts as consistent.
FARE_TOLERANCE = Decimal("0.01")

# Largest share of rejected records a batch may have and still be staged.
REJECT_RATE_THRESHOLD = 0.05

# Longest plausible flight, in hours; exactly this value passes.
MAX_DURATION_HRS = 48.0

# Season label that is not peak season.
REGULAR_SEASON_LABEL = "Regular"

# A plain decimal number: optional sign, digits, optional dot and digits.
# `\z` anchors at the true end of text (`$` would allow a final newline).
NUMERIC_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"

# Zoneless date and time in the one accepted layout.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Published top-N of the popular-routes mart.
TOP_ROUTES_N = 8

# Rows per ordering bucket when numbering rows inside a group. A group larger
# than this is split across tasks, so one hot group never lands in one task.
NUMBERING_BUCKET_ROWS = 200_000
