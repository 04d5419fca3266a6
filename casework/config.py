"""Run configuration and the business rule tables.

Every job takes one RunConfig so that a whole run shares a single clock
(``as_of``) and a single random seed. The rule tables below are the
project's published domain values; they are plain data so that a team can
change them without touching job code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Canonical demographic domains.
AGE_GROUPS = ("18-25", "26-35", "36-45", "46-55", "56-65", "65+")
REGIONS = ("North", "South", "East", "West", "Central")
CUSTOMER_TYPES = ("Premium", "Standard", "Basic")
GENDERS = ("Male", "Female", "Other", "Prefer not to say")

# Complaint workflow domains.
STATUSES = ("Open", "In Progress", "Resolved", "Closed")
FINISHED_STATUSES = ("Resolved", "Closed")
CHANNELS = ("Email", "Phone", "Web", "Chat", "Social Media")
HIGH_PRIORITY_SEVERITIES = ("Critical", "High")

# Synonym recodes, keyed by the lower-cased (untrimmed) input value.
AGE_GROUP_SYNONYMS = {
    "65 and above": "65+",
    "senior": "65+",
    "young adult": "18-25",
    "middle aged": "36-45",
}
REGION_SYNONYMS = {
    "northeast": "North",
    "northwest": "North",
    "southeast": "South",
    "southwest": "South",
}
CUSTOMER_TYPE_SYNONYMS = {
    "vip": "Premium",
    "regular": "Standard",
    "free": "Basic",
}
GENDER_SYNONYMS = {
    "m": "Male",
    "f": "Female",
    "non-binary": "Other",
    "unknown": "Prefer not to say",
}

# Sentiment lexicon: words counted once each when they occur as substrings.
NEGATIVE_WORDS = ("bad", "terrible", "awful", "horrible", "worst", "hate", "angry", "frustrated")
POSITIVE_WORDS = ("good", "great", "excellent", "amazing", "love", "happy", "satisfied")

# Severity tiers in match order: name, level (1 = most severe), score
# (4 = most severe), keywords, and the normal law of handling hours.
SEVERITY_TIERS = (
    ("Critical", 1, 4, ("outage", "breach", "safety", "emergency", "urgent", "critical"), 2.0, 0.5),
    ("High", 2, 3, ("billing error", "major", "disruption", "serious", "important"), 8.0, 2.0),
    ("Medium", 3, 2, ("feature", "minor", "improvement", "moderate"), 24.0, 6.0),
    ("Low", 4, 1, ("inquiry", "question", "cosmetic", "suggestion"), 72.0, 12.0),
)
# Severity given when no keyword hits and no stated severity exists.
DEFAULT_SEVERITY = "Medium"
# Severity whose hours law applies to unknown severities.
FALLBACK_HOURS_SEVERITY = "Low"

# Complaint types: id, name, category.
COMPLAINT_TYPES = (
    (1, "Product Quality", "Product"),
    (2, "Service Issues", "Service"),
    (3, "Billing Problems", "Financial"),
    (4, "Delivery Issues", "Logistics"),
    (5, "Technical Support", "Technical"),
    (6, "Account Management", "Account"),
    (7, "Refund Requests", "Financial"),
)

# Ext resolutions derived for finished complaints.
DERIVED_RESOLUTION_NOTE = "Complaint resolved successfully"
RESOLVER_PREFIX = "Agent_"
RESOLVER_POOL = 10


@dataclass(frozen=True)
class RunConfig:
    """Parameters shared by every job of one run.

    as_of: the single clock of the run; ages, tenures and "last 30 days"
        windows are measured against it, never against the wall clock.
    seed: seeds every random draw. Draws hash (seed, salt, key), so they do
        not depend on partitioning or on the order rows are processed.
    sample_size: how many unresolved complaints get placeholder resolutions.
    trend_days: length of the trailing window of the daily trend reports.
    id_bucket_rows: target rows per range bucket when dense ids are assigned.
    skew_fraction: share of a join side above which one key is treated as hot
        and split across several tasks.
    salt_buckets: how many tasks share the rows of a hot key.
    """

    as_of: datetime = datetime(2026, 1, 1, 0, 0, 0)
    seed: int = 42
    sample_size: int = 100
    trend_days: int = 30
    id_bucket_rows: int = 1 << 21
    skew_fraction: float = 0.01
    salt_buckets: int = 32
    strict_dates: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def as_of_text(self) -> str:
        return self.as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
