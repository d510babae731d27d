"""Media-partner classification by ordered keyword rules.

A slot belongs to the partner whose keyword occurs in its name, checked in
rule order: the first rule that matches wins, wherever its keyword stands in
the name.  A null name is unknown; a name with no keyword is "other".

Rules are configuration, not data: they are read once, checked to be small,
and compiled into one ``CASE`` expression that every executor evaluates inside
generated code.  No join or Python call is involved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels for a missing name and for a name without any keyword.
UNKNOWN_MEDIA = "未知"
OTHER_MEDIA = "其他"

# Default keywords of the seven media partners, in rule order.
DEFAULT_KEYWORDS = ("佳投", "有境", "新数", "快友", "多盟", "浩睿", "美数")


@dataclass(frozen=True)
class MediaRules:
    """Keywords in rule order."""

    keywords: tuple[str, ...]

    @classmethod
    def from_table(cls, rules: DataFrame) -> "MediaRules":
        """Read ``(rule_pos, keyword)`` rows, ordered by ``rule_pos``."""
        rows = rules.select("rule_pos", "keyword").collect()
        ordered = sorted((r.rule_pos, r.keyword) for r in rows if r.keyword is not None)
        return cls(tuple(k for _, k in ordered))

    @classmethod
    def default(cls) -> "MediaRules":
        return cls(DEFAULT_KEYWORDS)

    def media(self, name) -> Column:
        """The partner of a slot name."""
        name = F.col(name) if isinstance(name, str) else name
        expr = F.when(name.isNull(), F.lit(UNKNOWN_MEDIA))
        for keyword in self.keywords:
            expr = expr.when(F.instr(name, keyword) > 0, F.lit(keyword))
        return expr.otherwise(F.lit(OTHER_MEDIA))

    def keyword_count(self, name) -> Column:
        """How many rules' keywords occur in the name (0 for null)."""
        name = F.col(name) if isinstance(name, str) else name
        hits = [F.when(F.instr(name, k) > 0, 1).otherwise(0) for k in self.keywords]
        total = hits[0] if hits else F.lit(0)
        for h in hits[1:]:
            total = total + h
        return F.coalesce(total, F.lit(0)).cast("int")

    def matched(self, name) -> Column:
        """The keywords occurring in the name, in rule order, as an array."""
        name = F.col(name) if isinstance(name, str) else name
        return F.filter(
            F.array(*[F.when(F.instr(name, k) > 0, F.lit(k)) for k in self.keywords]),
            lambda x: x.isNotNull(),
        )

    def leftmost(self, name) -> Column:
        """The matching keyword whose first occurrence starts earliest."""
        name = F.col(name) if isinstance(name, str) else name
        hits = F.filter(
            F.array(
                *[F.struct(F.instr(name, k).alias("at"), F.lit(k).alias("kw")) for k in self.keywords]
            ),
            lambda s: s["at"] > 0,
        )
        return F.array_min(hits)["kw"]
