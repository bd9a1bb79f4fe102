"""Business rule tables: code mappings, bands, score edges and segment names.

These are plain data so that a caller can pass a different table to any function that
uses one. The defaults are the rules of the customer-analytics jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

# Country code of each market extract and the country label it is reported under.
COUNTRY_LABELS: dict[str, str] = {"F01": "DE", "F02": "FR", "F03": "AT", "F04": "CH"}

# Salutation codes (after leading zeros and a trailing ".0" are removed) and their text.
# Matching is exact, so a lower-case "x" is not a code.
SALUTATIONS: dict[str, str] = {
    "1": "Mr.",
    "2": "Ms.",
    "3": "Mr./Ms.",
    "4": "Company",
    "5": "Company Address",
    "6": "Miss",
    "7": "Family",
    "X": "Diverse",
}

# Acquisition sources, lowest priority first: a pattern found later in this list wins
# when several occur in the free-text source. Matching ignores case.
SOURCE_PATTERNS: tuple[tuple[str, str], ...] = (
    ("amazon", "Amazon"),
    ("google", "Google"),
    ("newsletter", "Newsletter"),
    ("social", "Social Media"),
    ("offline", "Offline"),
)

# Channel of each source name; any other name (including "") has channel "".
ONLINE_SOURCES: tuple[str, ...] = ("Amazon", "Google", "Newsletter", "Social Media")
OFFLINE_SOURCES: tuple[str, ...] = ("Offline",)

# Age bands as (highest age in the band, label); older than the last bound is "65+".
AGE_BANDS: tuple[tuple[int, str], ...] = ((18, "0-18"), (30, "19-30"), (50, "31-50"), (65, "51-65"))
AGE_OVERFLOW = "65+"
AGE_UNKNOWN = "Unknown"


@dataclass(frozen=True)
class Bins:
    """Fixed score edges.

    ``edges`` are the inner bin edges in ascending order, ``labels`` the scores of the
    len(edges) + 1 bins from lowest to highest value. ``closed`` says which side of each
    bin is closed: "left" gives [a, b) bins, "right" gives (a, b] bins. The outermost bins
    are open-ended, so every value gets a score.
    """

    edges: tuple
    labels: tuple[int, ...]
    closed: str


# Money over five years: [0,100) 1, [100,200) 2, [200,500) 3, [500,1000) 4, 1000+ 5.
MONETARY_BINS = Bins(edges=(100, 200, 500, 1000), labels=(1, 2, 3, 4, 5), closed="left")
# Orders over five years: up to 1 is 1, (1,3] 2, (3,6] 3, (6,15] 4, above 15 is 5.
FREQUENCY_BINS = Bins(edges=(1, 3, 6, 15), labels=(1, 2, 3, 4, 5), closed="right")
# Days since the last purchase: up to 30 is 5, (30,90] 4, (90,180] 3, (180,365] 2, above 1.
RECENCY_BINS = Bins(edges=(30, 90, 180, 365), labels=(5, 4, 3, 2, 1), closed="right")

NO_PURCHASE_DAYS = 9999

PROSPECT_SEGMENT = "13-Interessenten"
UNKNOWN_SEGMENT = "Unknown"
UNCLASSIFIED_SEGMENT = "Nicht klassifiziert"

# Segment rules in first-match order: (mf scores, r scores, segment).
SEGMENT_RULES: tuple[tuple[tuple[int, ...], tuple[int, ...], str], ...] = (
    ((4, 5), (4, 5), "01-Champions"),
    ((4, 5), (2, 3), "02-Treue Kunden"),
    ((5,), (1,), "03-Nicht zu verlieren"),
    ((2, 3), (3, 4, 5), "04-Potenziell loyale Kunden"),
    ((3,), (2,), "05-Brauchen Aufmerksamkeit"),
    ((3, 4), (1,), "06-Gefährdete Kunden"),
    ((1,), (4, 5), "08-Reaktivierte Kunden"),
    ((1,), (2, 3), "09-Vielversprechende Kunden"),
    ((2,), (2,), "10-Abwandernde Kunden"),
    ((2,), (1,), "11-Schlafende Kunden"),
    ((1,), (1,), "12-Verlorene Kunden"),
)

# The alternative six-label scheme on (r, f, m) scores, first match wins.
SIMPLE_SEGMENTS = (
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "New Customers",
    "At Risk",
    "Lost Customers",
)

DEFAULT_AS_OF = "2026-01-01"
