"""One spelling for values that differ only in letter case or white space.

Values of a column belong together when they are equal after :func:`folded`.
All of a group take its most frequent spelling, ties to the smallest in
code-point order; a spelling is always one that occurs.

Spellings are counted for all columns in one grouped aggregate. Most columns
have few spellings to change, which are replaced in a projection; a column
with many is joined with its dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsift.operators.lookup import look_up
from tabsift.operators.profile import category_profile
from tabsift.session import materialize

#: A column with at most so many spellings to change gets them as constants.
FEW_CHANGES = 200


def folded(value: str | Column) -> Column:
    """Lower case, every run of Unicode white space one space, none at the ends."""
    value = F.col(value) if isinstance(value, str) else value
    return F.trim(F.regexp_replace(F.lower(value), r"\p{IsWhite_Space}+", " "))


@dataclass
class Spellings:
    """The spelling of every value, as ``(column, value, n, result)``, and how many change in each column."""

    dictionary: DataFrame
    changes: dict[str, int]
    n_bytes: dict[str, int]
    rows: int

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with standard spellings; NULLs and values that were not counted stay as they are."""
        few = [c for c, n in self.changes.items() if 0 < n <= FEW_CHANGES]
        changed = self.dictionary.where(F.col("column").isin(few) & (F.col("value") != F.col("result")))
        constants: dict[str, dict[str, str]] = {c: {} for c in few}
        for r in changed.collect() if few else []:
            constants[r["column"]][r["value"]] = r["result"]
        out = df
        for c, spelling in constants.items():
            out = out.replace(spelling, subset=[c])
        for c, n in self.changes.items():
            if n > FEW_CHANGES:
                own = self.dictionary.where(F.col("column") == c)
                out = look_up(out, c, own, "_spelling", self.n_bytes[c], self.rows)
                out = out.withColumn(c, F.coalesce("_spelling", c)).drop("_spelling")
        return out


def fit_spellings(df: DataFrame, columns: Sequence[str]) -> Spellings:
    """Count the spellings of ``columns`` and choose one for each group; one small row per column reaches the driver."""
    counts = category_profile(df, columns).where(F.col("value").isNotNull()).withColumn("_folded", folded("value"))
    commonest_first = Window.partitionBy("column", "_folded").orderBy(F.desc("n"), "value")
    dictionary = materialize(
        counts.withColumn("result", F.first("value").over(commonest_first)).drop("_folded"), "spellings")
    summary = dictionary.groupBy("column").agg(
        F.count_if(F.col("value") != F.col("result")).alias("changes"), F.sum("n").alias("rows"),
        F.sum(F.octet_length("value") + F.octet_length("result") + 16).alias("bytes")).collect()
    return Spellings(dictionary, {r["column"]: r["changes"] for r in summary}, {r["column"]: r["bytes"] for r in summary},
                     max([r["rows"] for r in summary], default=0))
