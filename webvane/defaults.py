"""Default values for job parameters."""

HOME_COUNTRY = "xa"
COMMON_NAMESPACE = "general"
ORIGINS_TABLE = "origins"
APPEARANCES_TABLE = "origin_appearances"
REPORT_YEAR = 2019
SEED = 42
