"""Column expressions over free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title normalisation for passenger names: spelling variants, and the rare honorifics grouped as "Rare".
TITLE_ALIASES = {"Ms": "Miss", "Mlle": "Miss", "Mme": "Mrs"}
RARE_TITLES = ["Lady", "the Countess", "Capt", "Col", "Don", "Dr", "Major", "Rev", "Sir", "Jonkheer", "Dona"]


def honorific(name: Column | str) -> Column:
    """Text after the first comma and before the next period, trimmed, then normalised; NULL if absent."""
    c = F.col(name) if isinstance(name, str) else name
    raw = F.regexp_extract(c, r"^[^,]*,([^.]*)\.", 1)
    has = c.rlike(r"^[^,]*,[^.]*\.")
    t = F.trim(raw)
    norm = F.when(t.isin(RARE_TITLES), F.lit("Rare"))
    for k, v in TITLE_ALIASES.items():
        norm = norm.when(t == k, F.lit(v))
    return F.when(has, norm.otherwise(t))
