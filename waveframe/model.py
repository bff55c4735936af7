"""Constants shared by all jobs: key columns, beat symbols and the normalized beat width."""

# Points per beat after normalization.
BEAT_WIDTH = 2114

# Points per beat in the downsampled "shapes" used for comparison and model training.
SHAPE_WIDTH = 128

# Case-sensitive annotation symbols that mark a heartbeat. Anything else is a rhythm change, noise or a comment.
BEAT_SYMBOLS = (
    "N",
    "L",
    "R",
    "B",
    "A",
    "a",
    "J",
    "S",
    "V",
    "r",
    "F",
    "e",
    "j",
    "n",
    "E",
    "/",
    "f",
    "Q",
    "?",
)

# Maps each lead number to its voltage column.
LEAD_COLUMNS = {1: "voltage_lead1", 2: "voltage_lead2"}

# Default lead name when no naming rule matches.
UNNAMED_LEAD = "NON"

# A series is one lead of one record; a beat belongs to a series.
RECORD_KEYS = ["record_id"]
SERIES_KEYS = ["record_id", "lead_no"]
BEAT_KEYS = ["record_id", "lead_no", "beat_idx"]
