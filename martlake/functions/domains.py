"""Value domains of the warehouse's enumerated columns, in declared order.

The declared order matters where reports sort by an enum (channels sort
POS, ERP, E-commerce) and where tiers are compared (bronze < platinum).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loyalty tiers, lowest to highest.
LOYALTY_TIERS = ["bronze", "silver", "gold", "platinum"]
# Customer age bands.
AGE_GROUPS = ["18-24", "25-34", "35-44", "45-54", "55-64", "65+"]
# Store formats.
STORE_TYPES = ["flagship", "standard", "outlet", "online"]
# Sales channels; also the valid source systems of a sale line.
CHANNELS = ["POS", "ERP", "E-commerce"]
# Load run modes and statuses.
RUN_MODES = ["initial", "incremental"]
RUN_STATUSES = ["running", "completed", "failed"]
# Customer and store regions used by the generators.
REGIONS = ["Northeast", "Southeast", "Midwest", "West", "Southwest"]


def position_in(col: Column, domain: list[str]) -> Column:
    """1-based position of ``col`` in ``domain`` (0 when absent), for enum ordering."""
    return F.array_position(F.array(*[F.lit(v) for v in domain]), col)


def in_domain(col: Column, domain: list[str]) -> Column:
    """Exact, case- and space-sensitive membership; NULL counts as outside."""
    return F.coalesce(col.isin(domain), F.lit(False))
