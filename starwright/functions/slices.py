"""Declarative report slices: exact-match filters on dimension attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Slice:
    """Allowed values per dimension attribute.

    ``members`` maps a dimension role (``"product"``, ``"day"``, ...) to a
    mapping of attribute name to the allowed values.  Comparisons are exact on
    stored values, as a SQL ``=`` is: no trimming or case folding.
    """

    members: Mapping[str, Mapping[str, Sequence]] = field(default_factory=dict)

    def roles(self) -> list[str]:
        return list(self.members)

    def predicate(self, role: str) -> Column | None:
        """The filter on dimension ``role``, or None if the slice leaves it open."""
        preds = []
        for attr, allowed in self.members.get(role, {}).items():
            values = list(allowed)
            preds.append(
                F.col(attr) == F.lit(values[0]) if len(values) == 1 else F.col(attr).isin(values)
            )
        if not preds:
            return None
        out = preds[0]
        for p in preds[1:]:
            out = out & p
        return out


# The sales slice: Beverages, April of any year, sales representatives,
# customers in Germany or France.
SALES_SLICE = Slice(
    {
        "product": {"category_name": ["Beverages"]},
        "day": {"month": [4]},
        "employee": {"title": ["Sales Representative"]},
        "customer": {"country": ["Germany", "France"]},
    }
)
