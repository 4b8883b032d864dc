"""Load and backfill rules for routing a bond name to a family."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword in a bond name that identifies each family.
FAMILY_KEYWORDS = {"ipca": "IPCA", "pre": "Prefixado"}


def loads_into(family: str, name: Column) -> Column:
    """Check the load routing rule: the name contains the family's keyword, ignoring case.

    Each family is checked independently, so a name may match both or neither.
    """
    return F.coalesce(name.rlike(f"(?i){FAMILY_KEYWORDS[family]}"), F.lit(False))


def get_target_families(name: Column) -> Column:
    """Return an array of all families that a load routes the name to."""
    matches = (F.when(loads_into(family, name), family) for family in FAMILY_KEYWORDS)
    return F.array_compact(F.array(*matches))


def backfill_family(name: Column) -> Column:
    """Apply the backfill routing rule: `ipca` if the name contains uppercase `IPCA`, else `pre`."""
    return F.when(name.contains(FAMILY_KEYWORDS["ipca"]), "ipca").otherwise("pre")
