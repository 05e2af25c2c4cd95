"""Category encoding: frequency indices, one-hot blocks and assembled feature arrays.

Index order is the usual one for string indexing by frequency: the most
frequent value gets 0.0, ties go to the smaller text in code-point order.
Unlike ``pyspark.ml.feature.StringIndexer`` the dictionary stays a DataFrame,
so a column with millions of distinct values (an identifier) is indexed
without collecting its values anywhere:

* counts per ``(column, value)`` come from one grouped aggregate;
* ranks come from :func:`tabsift.operators.ordering.positions` (a window when
  the dictionary is provably small, range partitioning plus offsets beyond);
* a dictionary that passes a size check (``SMALL_DICTIONARY`` entries) is
  ranked with a per-column window (bounded by the check); its short columns
  (``LITERAL_MAP`` values) are gathered and applied as a constant map in the
  projection (folded to a literal, no join). Every other column is joined
  with the written dictionary by :func:`tabsift.operators.lookup.look_up`.

Feature vectors are built as ``array<double>`` with plain column expressions
(whole-stage codegen); :func:`to_vector` converts for ``pyspark.ml``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsift.operators.lookup import look_up
from tabsift.operators.ordering import positions
from tabsift.operators.profile import category_profile
from tabsift.session import avoid_interpreted_methods, materialize

# Dictionaries with at most this many entries are ranked by one window a column; a column with more cannot be listed.
SMALL_DICTIONARY = 100_000
# A gathered column dictionary this short is applied as a constant map inside the projection.
LITERAL_MAP = 1_000
# The one-hot blocks of a column with at most so many values are listed ready-made.
LISTED_BLOCKS = 32


@dataclass
class FrequencyIndex:
    """A fitted frequency dictionary ``(column, value, n, idx)`` for several columns.

    ``local`` holds, in index order, the values of the short columns of a
    dictionary that passed the small-size check; every other column is looked
    up by joining the (written) dictionary DataFrame.
    """

    dictionary: DataFrame
    sizes: dict[str, int]
    rows: int
    suffix: str = "_idx"
    local: dict[str, list[str]] = field(default_factory=dict)
    text_bytes: dict[str, int] = field(default_factory=dict)

    def values(self, column: str) -> list[str]:
        """Values of ``column`` in index order; refused for a column with over ``SMALL_DICTIONARY`` of them."""
        if column in self.local:
            return self.local[column]
        if self.sizes.get(column, 0) > SMALL_DICTIONARY:
            raise ValueError(f"dictionary of {column!r} is too large to list")
        rows = self.dictionary.where(F.col("column") == column).orderBy("idx").select("value").collect()
        return [r["value"] for r in rows]

    def index_of(self, column: str) -> Column:
        """The index of ``column``'s value as a constant-map lookup (small dictionaries only)."""
        values = self.values(column)
        lookup = F.map_from_arrays(
            F.array(*[F.lit(v) for v in values]).cast("array<string>"),
            F.array(*[F.lit(float(i)) for i in range(len(values))]).cast("array<double>"),
        )
        return F.try_element_at(lookup, F.col(column).cast("string"))

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Add ``<column><suffix>`` (double) for each indexed column; unknown or NULL values get NULL."""
        cols = list(self.sizes if columns is None else columns)
        literal = [c for c in cols if c in self.local]
        out = df.withColumns({c + self.suffix: self.index_of(c) for c in literal})
        for c in cols:
            if c not in literal:
                out = self._join_one(out, c)
        return out

    def _join_one(self, df: DataFrame, c: str) -> DataFrame:
        own = self.dictionary.where(F.col("column") == c).withColumnRenamed("idx", "result")
        n_bytes = self.text_bytes.get(c, 0) + 16 * self.sizes.get(c, 0)
        return look_up(df, c, own, c + self.suffix, n_bytes, self.rows)


def fit_frequency_index(df: DataFrame, columns: Sequence[str], suffix: str = "_idx") -> FrequencyIndex:
    """Fit frequency dictionaries for ``columns`` from one grouped count; NULL gets no index."""
    return frequency_index(category_profile(df, columns), columns, suffix)


def frequency_index(counts: DataFrame, columns: Sequence[str], suffix: str = "_idx") -> FrequencyIndex:
    """Frequency dictionaries from counts ``(column, value, n)``.

    The counts are written once to the checkpoint folder. When they hold at most
    ``SMALL_DICTIONARY`` entries (checked first) they are ranked with a window
    per column and the values of short columns (``LITERAL_MAP``) are gathered
    for constant-map lookups; otherwise ranks come from distributed running
    totals. Either way the dictionary itself stays a DataFrame.
    """
    counts = materialize(counts.where(F.col("value").isNotNull()), "counts")
    n_entries = counts.count()
    small = n_entries <= SMALL_DICTIONARY
    if small:
        # Bounded by the check: a window per column over the written counts, cheap to recompute.
        w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
        dictionary = counts.select("column", "value", "n", (F.row_number().over(w) - 1).cast("double").alias("idx"))
    else:
        ranked = positions(
            counts, [F.col("n").desc(), F.col("value").asc()], name="_pos", partition_by=["column"], start=0
        )
        dictionary = materialize(
            ranked.select("column", "value", "n", F.col("_pos").cast("double").alias("idx")), "dictionary"
        )
    summary = dictionary.groupBy("column").agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("rows"),
                                               F.sum(F.octet_length("value")).alias("bytes")).collect()
    sizes = {c: 0 for c in columns}
    sizes.update({r["column"]: r["k"] for r in summary})
    rows_total = max([r["rows"] for r in summary], default=0)
    short = [c for c in columns if sizes[c] <= LITERAL_MAP]
    local: dict[str, list[str]] = {c: [] for c in short}
    if short:
        for r in dictionary.where(F.col("column").isin(short)).orderBy("column", "idx").collect():
            local[r["column"]].append(r["value"])
    return FrequencyIndex(dictionary, sizes, rows_total, suffix, local, {r["column"]: r["bytes"] for r in summary})


def one_hot(index_col: str | Column, k: int) -> Column:
    """``k - 1`` slots: index ``i < k - 1`` sets slot ``i``; the last index, or none, is all zeros."""
    idx = F.col(index_col) if isinstance(index_col, str) else index_col
    if k <= 1:
        return F.array().cast("array<double>")
    before = F.coalesce(idx.cast("int"), F.lit(k - 1))
    zero, one = F.lit(0.0), F.lit(1.0)
    return F.concat(F.array_repeat(zero, before), F.array_repeat(one, F.when(before < k - 1, 1).otherwise(0)),
                    F.array_repeat(zero, F.lit(k - 2) - before))


def assemble(parts: Sequence[str | Column], arrays: Sequence[str | Column] = ()) -> Column:
    """Concatenate array blocks then scalars into one ``array<double>``, in the given order."""
    blocks = [F.col(a) if isinstance(a, str) else a for a in arrays]
    scalars = [(F.col(p) if isinstance(p, str) else p).cast("double") for p in parts]
    pieces = [*blocks]
    if scalars:
        pieces.append(F.array(*scalars))
    if not pieces:
        return F.array().cast("array<double>")
    return pieces[0] if len(pieces) == 1 else F.concat(*pieces)


def to_vector(features: str | Column) -> Column:
    """``array<double>`` to an ML dense vector (JVM-side conversion)."""
    return array_to_vector(F.col(features) if isinstance(features, str) else features)


@dataclass
class Encoder:
    """A fitted encoder: category columns, measures and the label, laid out as features."""

    mode: str
    index: FrequencyIndex
    categories: list[str]
    numeric: list[str]
    label: str
    label_index: str = "LabelInd"

    def category_blocks(self) -> list[tuple[str, int]]:
        """``(column, slots)`` per category column in feature order."""
        if self.mode == "ordinal":
            return [(c, 1) for c in self.categories]
        return [(c, self.index.sizes[c] - 1) for c in self.categories if self.index.sizes[c] > 1]

    def transform(self, df: DataFrame, features: str = "features", unseen_as_commonest: bool = False) -> DataFrame:
        """Keep ``df``'s columns and add ``features`` (array<double>) and, if it has a label, the label index.

        With ``unseen_as_commonest`` a category value that the encoder was not
        fitted on counts as the column's most frequent one, whose index is 0.
        """
        avoid_interpreted_methods(df.sparkSession)
        label = [self.label] if self.label in df.columns else []
        listed = {c for c, _ in self.category_blocks() if self.mode == "onehot" and c in self.index.local and self.index.sizes[c] <= LISTED_BLOCKS}
        placed = [c for c in self.categories if c not in listed]
        indexed = self.index.transform(df, [*placed, *label])
        place = {c: F.col(c + self.index.suffix) for c in placed}
        if unseen_as_commonest:
            place = {c: F.coalesce(idx, F.lit(0.0)) for c, idx in place.items()}
        measures = [F.col(c) for c in self.numeric]
        if self.mode == "ordinal":
            encoded = assemble([*place.values(), *measures])
        else:
            encoded = assemble(measures, [
                self._listed_block(c, k, unseen_as_commonest) if c in listed else one_hot(place[c], k + 1)
                for c, k in self.category_blocks()])
        return indexed.select(
            *df.columns, encoded.alias(features), *[F.col(c + self.index.suffix).alias(self.label_index) for c in label])

    def _listed_block(self, column: str, k: int, unseen_as_commonest: bool) -> Column:
        """The ``k`` slots of a column with few values, taken ready-made from a constant map."""
        blocks = [F.array(*[F.lit(float(i == slot)) for slot in range(k)]) for i in range(k + 1)]
        values = F.array(*[F.lit(v) for v in self.index.local[column]])
        found = F.try_element_at(F.map_from_arrays(values, F.array(*blocks)), F.col(column).cast("string"))
        return F.coalesce(found, blocks[0 if unseen_as_commonest else k])

    def slot_map(self) -> list[tuple[int, str, str | None, str]]:
        """``(slot, column, value, kind)`` for every feature slot."""
        out: list[tuple[int, str, str | None, str]] = []
        for c, k in self.category_blocks():
            if self.mode == "ordinal":
                out.append((len(out), c, None, "index"))
            else:
                for value in self.index.values(c)[:k]:
                    out.append((len(out), c, value, "one_hot"))
        for c in self.numeric:
            out.append((len(out), c, None, "numeric"))
        return out


def fit_encoder(
    df: DataFrame,
    label: str,
    mode: str = "onehot",
    categories: Sequence[str] | None = None,
    numeric: Sequence[str] | None = None,
) -> Encoder:
    """Fit dictionaries on all of ``df``.

    Without explicit lists, string columns other than the label are categories
    and every other column is a measure, each in table order.
    """
    if mode not in ("onehot", "ordinal"):
        raise ValueError("mode must be 'onehot' or 'ordinal'")
    types = dict(df.dtypes)
    cats = list(categories) if categories is not None else [c for c in df.columns if types[c] == "string" and c != label]
    nums = list(numeric) if numeric is not None else [c for c in df.columns if types[c] != "string" and c != label]
    index = fit_frequency_index(df, [*cats, label])
    return Encoder(mode=mode, index=index, categories=cats, numeric=nums, label=label)
