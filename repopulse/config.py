"""Fixed conventions of the repository feed and the dashboard."""

# Arrival batches are 60-second windows counted from this instant (UTC).
BATCH_ORIGIN = "2026-03-02 00:00:00"
BATCH_SECONDS = 60

# Languages the poller searches for, in dashboard order.
DASHBOARD_LANGUAGES = ("Python", "Ruby", "C")

# The dashboard shows this many words per language (its heading says "Top 10").
TOP_WORDS = 11

# Rows printed by the console preview of the word count result.
WORD_PREVIEW_ROWS = 50

# Result names and the endpoint each is posted to, with the value lists of its payload.
RESULT_ENDPOINTS = {
    "languageCount": "updateData_languageCount",
    "pushCount": "updateData_pushCount",
    "starCount": "updateData_starCount",
    "wordCount": "updateData_wordCount",
}
ENDPOINT_VALUE_LISTS = {
    "updateData_languageCount": ("Total_count",),
    "updateData_pushCount": ("Push_count",),
    "updateData_starCount": ("Average_star",),
    "updateData_wordCount": ("word", "count"),
}

# The text the feed writes for a missing value.
MISSING_TEXT = "None"
