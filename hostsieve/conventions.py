"""Constants shared by all jobs."""

SEED = 42

BENIGN_FEED = "benign"
BENIGN_NAME_FEEDS = ("benign_traffic", "benign_toplist")

# Threat types with domain name lists, and the subset that also has record exports.
NAME_TASKS = ("dga", "malware", "phishing")
RECORD_TASKS = ("malware", "phishing")

NAME_KIND = "domain"
RECORD_KINDS = ("dns", "rdap", "geo")
# Record kinds that contain a nested object with no fixed schema.
NESTED_KINDS = ("dns", "rdap")

# Key columns that identify a training set.
DATASET = ("task", "kind")

# Name of the text column in the CSV training sets of each kind.
TEXT_COLUMNS = {
    "domain": "domain_name",
    "dns": "input_string",
    "rdap": "input_string",
    "geo": "input_string",
}

# Maximum input length in tokens, for domain names and for each task and kind.
NAME_LENGTH = 32
MAX_LENGTHS = {
    "dga": {"domain": 32},
    "malware": {"domain": 32, "geo": 50, "dns": 150, "rdap": 230},
    "phishing": {"domain": 32, "geo": 64, "dns": 150, "rdap": 250},
}

# Code points per token for each character-level tokenizer.
UNIT_SIZES = {"char": 1, "ngram": 3}

VALIDATION_FRACTION = 0.2
PATIENCE = 3

# Early-stopping monitor -> (log column, sign that makes lower values better).
MONITORS = {"loss": ("val_loss", 1), "f1": ("val_f1", -1)}


def text_column(kind: str) -> str:
    """Return the CSV text column name for `kind`, or raise ValueError if the kind is unknown."""
    if kind not in TEXT_COLUMNS:
        raise ValueError(
            f"unknown kind {kind!r}; expected one of {', '.join(TEXT_COLUMNS)}"
        )
    return TEXT_COLUMNS[kind]
