"""District codes and their successors.

Districts are five-character codes (two for the province, three local). Some
codes were retired when districts were merged or renamed; rows that still carry
them are moved to the successor code.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retired district code -> successor, as applied to resident rows.
RESIDENT_CODE_SUCCESSORS = {"28170": "28177"}

# Retired district code -> successor, as applied to pension workplace rows.
PENSION_CODE_SUCCESSORS = {
    "28170": "28177",
    "41195": "41190",
    "41197": "41190",
    "41199": "41190",
    "41592": "41590",
}


def remap_code(c: Column, successors: dict[str, str]) -> Column:
    """Replace a retired code by its successor; other values (null included) pass unchanged."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(successors.items())])
    return F.coalesce(F.try_element_at(mapping, c), c)


def district_of_admin_code(c: Column) -> Column:
    """A ten-character administrative code's district: its first five characters."""
    return F.substring(c, 1, 5)
