"""Default parameters for the predefined queries."""

KEYWORD = "asim"
HASHTAG = "#Asim"
MORNING_HOURS = (8, 10)
LAST_BATCH = "Day7"
