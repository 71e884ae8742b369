"""Rule-based segments over (r, f, m) scores.

A rule list is an ordered tuple of (label, condition); the first matching rule
wins and ``default`` names everything left. Conditions are small dicts of
score bounds so that callers can supply their own lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A condition maps a score name to (lowest, highest) inclusive bounds.
Rule = tuple[str, dict[str, tuple[int, int]]]

# CRM rules for order-based scores, in order; (1, 1, 1) reaches Hibernating
# first, so Lost never matches under these rules.
CRM_RULES: tuple[Rule, ...] = (
    ("Champions", {"r": (5, 5), "f": (4, 5), "m": (4, 5)}),
    ("Loyal Customers", {"r": (3, 5), "f": (4, 5)}),
    ("Potential Loyalists", {"r": (4, 5), "f": (2, 3)}),
    ("New Customers", {"r": (5, 5), "f": (1, 2)}),
    ("Promising", {"r": (4, 5), "f": (1, 1)}),
    ("Need Attention", {"r": (3, 3), "f": (3, 5), "m": (3, 5)}),
    ("About to Sleep", {"r": (3, 3), "f": (1, 2)}),
    ("At Risk", {"r": (1, 2), "f": (4, 5), "m": (4, 5)}),
    ("Cannot Lose Them", {"r": (1, 1), "f": (4, 5)}),
    ("Hibernating", {"r": (1, 2), "f": (1, 2), "m": (1, 2)}),
    ("Lost", {"r": (1, 1), "f": (1, 1), "m": (1, 1)}),
)
CRM_DEFAULT = "Others"

# Compact rules for snapshot scores, in order.
COMPACT_RULES: tuple[Rule, ...] = (
    ("Champions", {"r": (4, 5), "f": (4, 5), "m": (4, 5)}),
    ("Loyal", {"r": (3, 5), "f": (3, 5), "m": (3, 5)}),
    ("Promising", {"r": (3, 5), "f": (1, 2)}),
    ("At Risk", {"r": (1, 2), "f": (3, 5), "m": (3, 5)}),
    ("Hibernating", {"r": (1, 2), "f": (2, 5)}),
)
COMPACT_DEFAULT = "Lost"


def segment_expr(r: Column, f: Column, m: Column, rules=CRM_RULES, default=CRM_DEFAULT) -> Column:
    """First-match label of the scores; null when any score is null."""
    scores = {"r": r, "f": f, "m": m}
    expr = None
    for label, bounds in rules:
        cond = F.lit(True)
        for name, (lo, hi) in bounds.items():
            cond = cond & scores[name].between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    any_null = r.isNull() | f.isNull() | m.isNull()
    return F.when(any_null, F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(default)))


def segment_crm(scored: DataFrame, output: str = "rfm_segment", rules=CRM_RULES,
                default=CRM_DEFAULT) -> DataFrame:
    return scored.withColumn(output, segment_expr(F.col("r_score"), F.col("f_score"),
                                                  F.col("m_score"), rules, default))


def segment_compact(scored: DataFrame, output: str = "segment", rules=COMPACT_RULES,
                    default=COMPACT_DEFAULT) -> DataFrame:
    return scored.withColumn(output, segment_expr(F.col("r_score"), F.col("f_score"),
                                                  F.col("m_score"), rules, default))


def rfm_cell(r: Column, f: Column, m: Column) -> Column:
    """Three-digit text of the scores, such as '543'."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def rfm_total(r: Column, f: Column, m: Column) -> Column:
    return (r + f + m).cast("int")


def rfm_weighted(r: Column, f: Column, m: Column, weights=(0.4, 0.3, 0.3)) -> Column:
    """Weighted score at two decimals, computed on exact decimals (4.1 for 5, 4, 3)."""
    wr, wf, wm = (F.lit(str(w)).cast("decimal(4,2)") for w in weights)
    total = r.cast("decimal(4,0)") * wr + f.cast("decimal(4,0)") * wf + m.cast("decimal(4,0)") * wm
    return F.round(total, 2).cast("double")
