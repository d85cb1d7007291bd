"""Labelling rules, as data.

Three rule profiles label the same messages differently; each job picks one
by name.  The values below are the defaults every job uses unless a caller
passes its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Support accounts whose author id maps to a company; every other id is "Other".
COMPANY_ACCOUNTS: dict[str, str] = {
    "115852": "Amazon",
    "115854": "Apple",
    "17919972": "Uber",
    "115873": "Microsoft",
}
COMPANY_DEFAULT = "Other"

# Companies for the numeric-id rule, by remainder of the id divided by 4
# (remainder 0, 1, 2; any other remainder, negative ones included, is the last).
MODULO_COMPANIES: tuple[str, str, str, str] = ("Apple", "Google", "Microsoft", "Amazon")

# Keyword rule, matched as substrings ignoring ASCII case: HIGH words first.
KEYWORDS_HIGH: tuple[str, ...] = ("broken", "bad", "error", "issue", "bug", "crash", "terrible")
KEYWORDS_MEDIUM: tuple[str, ...] = ("help", "please", "question", "support", "issue")

# Case-sensitive keyword rule of the prototype fan-out job.
LIKE_HIGH: tuple[str, ...] = ("broken", "bad", "error", "issue")
LIKE_MEDIUM: tuple[str, ...] = ("help", "please")

# Length rule: more than 200 code points HIGH, more than 100 MEDIUM, else LOW.
LENGTH_HIGH_OVER = 200
LENGTH_MEDIUM_OVER = 100

# Labels the stored table accepts.
ALLOWED_COMPANIES: tuple[str, ...] = ("Amazon", "Apple", "Uber", "Microsoft", "Other")
ALLOWED_PRIORITIES: tuple[str, ...] = ("HIGH", "MEDIUM", "NORMAL")

# Stored-table column limits, in code points.
MAX_AUTHOR_LEN = 100
MAX_COMPANY_LEN = 50
MAX_PRIORITY_LEN = 20
MAX_TEXT_LEN = 280

# Provenance tag of the preview job.
DEFAULT_TAG = "PROCESSED_BY_FLINK_V1"


@dataclass(frozen=True)
class Profile:
    """One rule set: how to pick a company and a priority for a message."""

    name: str
    company_rule: str          # "lookup" or "modulo"
    priority_rule: str         # "keyword", "like" or "length"
    accounts: dict[str, str] = field(default_factory=lambda: dict(COMPANY_ACCOUNTS))


PROFILES: dict[str, Profile] = {
    # The scheduled stream enrichment: numeric-id company, length priority.
    "length": Profile("length", "modulo", "length"),
    # The batch loader: account lookup, keyword priority ignoring case.
    "keyword": Profile("keyword", "lookup", "keyword"),
    # The three-sink prototype: account lookup, case-sensitive keywords.
    "like": Profile("like", "lookup", "like"),
}
