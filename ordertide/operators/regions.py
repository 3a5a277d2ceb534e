"""Corrects misspelt region names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ordertide.operators.silver import FILL_DEFAULTS
from ordertide.schemas import VALID_REGIONS

#: Short forms in use, as they read after ``_plain``.
SHORT_FORMS = {"n. america": "North America", "latam": "Latin America"}


def _plain(text: Column) -> Column:
    """Lower case, with hyphens and runs of white space as single blanks and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"[-\s\x0B\p{Z}]+", " "))


def _swapped(name: str) -> list[str]:
    """``name`` with each pair of neighbouring characters swapped."""
    return [name[:i] + name[i + 1] + name[i] + name[i + 2:] for i in range(len(name) - 1)]


def corrected_region(region: Column) -> Column:
    """The valid name that ``region`` means, allowing for one typing error; else the name for unknown regions.

    An error is one character inserted, removed or replaced, or two neighbours swapped. Short
    forms must be exact but for case and spacing.
    """
    text = _plain(region)
    out = F.when(F.lit(False), F.lit(""))
    for short, name in SHORT_FORMS.items():
        out = out.when(text == short, F.lit(name))
    for name in VALID_REGIONS:
        near = F.levenshtein(text, F.lit(name.lower()), 1) >= 0
        out = out.when(near | text.isin(_swapped(name.lower())), F.lit(name))
    return out.otherwise(F.lit(FILL_DEFAULTS["region"]))


def correct_regions(silver: DataFrame) -> DataFrame:
    """Silver with corrected regions; ``given_region`` keeps the name as it was."""
    return silver.withColumn("given_region", F.col("region")).withColumn("region", corrected_region(F.col("given_region")))


def region_corrections(corrected: DataFrame) -> DataFrame:
    """Each spelling that was changed, the region it now counts for, and its orders."""
    return (corrected.where(~F.col("region").eqNullSafe(F.col("given_region")))
            .groupBy("given_region", "region").agg(F.count(F.lit(1)).alias("order_count")))
