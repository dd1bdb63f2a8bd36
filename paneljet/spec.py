"""Key columns shared by every person-day table."""

# Participant, study interval (calendar year) and day counted from 1 within it.
ENTITY = "id"
PERIOD = "study_interval"
DAY = "day_in_study"
KEY = (ENTITY, PERIOD, DAY)

# Ingest-order column added at scan time; "first row" always means lowest _seq.
ORDER = "_seq"
