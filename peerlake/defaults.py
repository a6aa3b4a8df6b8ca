"""Default parameters for the ready-made queries."""

from datetime import date

DELIMITER = ";"
BACKUP_DELIMITER = ","

# The ledger already includes the points for checks before this date.
LEDGER_SETTLED_BEFORE = date(2024, 12, 1)

# Peers with no activity on or after this date are erased.
INACTIVE_SINCE = date(2024, 12, 1)

# Reviewers are selected from peers who entered the campus on or after this date.
ON_CAMPUS_SINCE = date(2024, 12, 1)

# Pseudonymisation key for sample releases. It is public, so a real release needs its own key.
SAMPLE_RELEASE_KEY = "sample-release"

# Attendance reports.
ATTENDANCE_DAY = date(2024, 6, 12)
EARLY_BEFORE_S = 9 * 3600
EARLY_ENTRIES = 10
LEAVERS_AS_OF = date(2024, 12, 15)
LEAVERS_DAYS = 30
LEAVERS_TIMES = 3

# Curriculum reports.
BLOCK = "N"
OTHER_BLOCK = "DB"
FIRST_TASK = "G2_brisk_ledger"
SECOND_TASK = "DB1_amber_beacon"
THIRD_TASK = "N1_tiny_maze"
HELP_TASK = "NET4_rapid_quill"
LUCKY_CHECKS = 5
LUCKY_EVENTS = 3

# Minimum points one peer must pay another to count as a regular payer.
REGULAR_POINTS = 4

ROUTINE_SCHEMA = "public"
ROUTINE_SEARCH = "DROP TRIGGER"

# Train/test cutoffs: models are trained on data before these dates and evaluated on later data.
TRAINING_CUTOFF = date(2024, 10, 1)
DROPOUT_AS_OF = date(2024, 10, 31)
FORECAST_START = date(2024, 12, 1)
