"""Names and thresholds shared by the jobs.

Every threshold is a default; the operators take it as a parameter.
"""

from __future__ import annotations

# Zone names of the fleet hierarchy, in the column order of the wide tables.
ZONES = ["central_valley", "coastal", "imperial", "kern", "mojave", "sonoran"]
FLEET = "fleet"

# The six weather measures at each plant, as stored.
MEASURES = ["dswrf", "dni", "dhi", "tcdc", "t2m", "w10m"]
# Measures that are averaged to zones (beam and diffuse are only used by the physics).
ZONE_MEASURES = ["dswrf", "tcdc", "t2m", "w10m"]

# Predictors compared by the evaluation, with the constant-zero reference last.
PREDICTORS = ["p50_mw", "fleet_ac_mw", "baseline_clear_sky_mw", "baseline_smart_mw", "zero"]
REFERENCE_PREDICTOR = "baseline_clear_sky_mw"

# Cut dates of the fixed time split (UTC, start inclusive).
SPLIT_CUTS = ("2025-01-01 00:00:00", "2025-07-01 00:00:00")
PERIODS = ["train", "validate", "test"]

BRIGHT_CEILING_MW = 100.0  # ceiling above which an hour counts as daylight for grading
DRIFT_PHYSICS_MW = 500.0  # physics estimate above which drift ratios are taken
MIN_BRIGHT_HOURS = 6  # bright hours a day needs to serve as a persistence reference
SMART_DAYS = 7  # days averaged by smart persistence
MIN_INTERVALS = 12  # five-minute readings an hour needs to be graded
SLOTS_PER_DAY = 288
DONE_DAY_SLOTS = 276
FROZEN_RUN_ROWS = 12
LARGE_NEGATIVE_MW = -100.0
IMPLAUSIBLE_CURTAILMENT_MW = 30000.0
ROLLING_DAYS = 30
CAL_LOW, CAL_HIGH, CAL_MIN_ROWS = 0.1, 0.9, 150
NOMINAL_COVERAGE = 0.8
SEAL_HOURS, SEAL_DAYS = 47, 4
LEAD_BUCKET_HOURS = 6
EXIT_MIN_LEAD = 4
DUE_OFFSET_HOURS = 8  # a day's run becomes due this many hours after midnight UTC
RUN_HOUR = 6

# Registry building.
SOLAR_TECHNOLOGY = "Solar Photovoltaic"
OPERATING_PREFIX = "(OP)"
DC_AC_RATIO = 1.275
DEFAULT_AZIMUTH = 180.0
DEFAULT_FIXED_TILT = 22.0
UNKNOWN_COUNTY = "UNKNOWN"
MAX_SAMPLE_KM = 5.0
