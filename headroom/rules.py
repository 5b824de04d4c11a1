"""Business rules for the scorecard, used as default arguments by the jobs."""

from datetime import datetime

# Non-residential community districts: parks, airports and cemeteries.
EXCLUDED_DISTRICTS = (164, 226, 227, 228, 355, 356, 480, 481, 482, 483, 484, 595)

# Borough names keyed by the first digit of the community district code.
BOROUGHS = {1: "Manhattan", 2: "Bronx", 3: "Brooklyn", 4: "Queens", 5: "Staten Island"}

# Years whose housing completions are scored, and all years covered by the housing table.
SCORED_YEARS = range(2015, 2025)
RECORDED_YEARS = range(2010, 2025)

# Transit travel time threshold, in minutes, within which jobs count as reachable.
TRAVEL_MINUTES = 45

# Enrollment reports are included only if their data is dated after this local time.
REPORT_CUTOFF = datetime(2023, 1, 2, 13, 15, 57)

# A school district is under-enrolled if spare seats exceed the margin; below the floor, no status.
SEAT_MARGIN = 1000
SEAT_FLOOR = -1_000_000

# Job access tertile and quintile labels in ascending order, and those that count as housing-ready.
TERTILE_LABELS = ("Low", "Medium", "High")
QUINTILE_LABELS = ("Very Low", "Low", "Medium", "High", "Very High")
READY_LABELS = ("Medium", "High", "Very High")
