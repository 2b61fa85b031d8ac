"""Domain constants and tunable defaults.

Everything here is plain configuration: the journey stages and their display
labels, the satisfaction rule, thresholds for topic discovery, the stop-word
list used for topic matching and the words a CSV export uses for a missing
value.  Operators take these as defaults so callers can override them.
"""

from __future__ import annotations

# Customer-journey stages in dashboard order, with their display labels.
STAGES: tuple[str, ...] = ("pre_visit", "sales", "contract", "after_sales")
STAGE_LABELS: dict[str, str] = {
    "pre_visit": "Pre-visit",
    "sales": "Sales",
    "contract": "Contract",
    "after_sales": "After-sales",
}

# Satisfaction labels in dashboard order (positive first).
SATISFACTIONS: tuple[str, ...] = ("positive", "negative")

# A review is positive when stars >= this value.
POSITIVE_MIN_STARS = 4.0

# A stage flag is set when its probability is strictly above this value.
JOURNEY_THRESHOLD = 0.5

# Topic discovery: smallest slice that is clustered, topics kept per slice,
# naming samples per topic, keywords kept per topic and shown in a prompt.
MIN_SLICE_DOCUMENTS = 40
TOPICS_PER_SLICE = 10
SAMPLES_PER_TOPIC = 5
KEYWORDS_PER_TOPIC = 10
PROMPT_KEYWORDS = 12
SAMPLE_MAX_CHARS = 400
TOPIC_NAME_MAX_CHARS = 80

# Evidence reviews handed to the recommendation generator.
EVIDENCE_REVIEWS = 5

# Characters kept by review cleaning besides ASCII letters and digits.
CLEAN_ALLOWED_PUNCTUATION = ".,!?;:'\"()/%&-"

# Words that a CSV export writes for a missing value; a text cell exactly
# equal to one of them (or empty) is read as null.
MISSING_VALUE_WORDS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null", "",
)

# Stop words dropped from topic keywords before substring matching; the
# domain word "car" is included because nearly every review mentions it.
STOP_WORDS: tuple[str, ...] = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "had",
    "has", "have", "he", "her", "his", "i", "in", "is", "it", "its", "me",
    "my", "of", "on", "or", "our", "she", "so", "that", "the", "their",
    "them", "they", "this", "to", "was", "we", "were", "with", "you", "your",
    "very", "car",
)

# Quadrant keys and their labels per polarity of the cell.
QUADRANT_LABELS: dict[str, dict[str, str]] = {
    "negative": {
        "critical": "Priority fix",
        "highVolume": "High volume",
        "watch": "Watch",
        "lowPriority": "Low priority",
    },
    "positive": {
        "critical": "Improve",
        "highVolume": "Strength",
        "watch": "Watch",
        "lowPriority": "Hidden strength",
    },
}

# Recommendation goal per satisfaction.
MODES: dict[str, str] = {"positive": "keep", "negative": "improve"}


def prob_col(stage: str) -> str:
    return f"{stage}_prob"


def pred_col(stage: str) -> str:
    return f"{stage}_pred"


JOURNEY_COLUMNS: tuple[str, ...] = tuple(
    c for s in STAGES for c in (prob_col(s), pred_col(s))
)
