"""Exact 80/20 train/test splits of the labelled rows."""

from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour
from skyledger.operators.features import has_all_features
from skyledger.operators.ranking import RankIndex, add_global_row_number
from skyledger.schemas import READING_KEY
from skyledger.sources.scratch import materialize


class SplitRule(Enum):
    """The columns that rows are sorted by before splitting. Null timestamps sort last."""

    # Holds out the most recent readings.
    CHRONOLOGICAL = ("observed_at", "city")
    # Holds out the cities whose names sort last.
    POSITIONAL = ("city", "observed_at")

    @property
    def bucket(self) -> Column:
        """A coarse bucketing of the sort order: the epoch hour or the first letter of the city."""
        if self is SplitRule.CHRONOLOGICAL:
            return epoch_hour("observed_at")
        return F.substring("city", 1, 1)


def compute_train_size(num_rows: int) -> int:
    """Return 80% of ``num_rows``, rounded down."""
    return num_rows * 4 // 5


def assign_splits(labelled: DataFrame, rule: SplitRule) -> DataFrame:
    """Return each row's key, ``position``, train/test ``split`` and ``complete`` flag."""
    keys = labelled.select(*READING_KEY, has_all_features().alias("complete"))
    numbered, count = add_global_row_number(keys, rule.value)
    split_label = _split_label(F.col("position") < compute_train_size(count))
    return numbered.select(
        *READING_KEY, "position", split_label.alias("split"), "complete"
    )


class Split:
    """The same train/test split as ``assign_splits``, computed without a global sort.

    Rows with missing features count towards the split point but are excluded from ``train`` and ``test``.
    """

    def __init__(
        self, materialized_df: DataFrame, rule: SplitRule = SplitRule.CHRONOLOGICAL
    ) -> None:
        self._ranking = RankIndex(materialized_df, rule.value, rule.bucket)
        self.count = self._ranking.count
        self.cut = compute_train_size(self.count)

    @classmethod
    def of(
        cls, labelled: DataFrame, rule: SplitRule = SplitRule.CHRONOLOGICAL
    ) -> "Split":
        """Create a split from ``labelled``, materializing it so that it is computed only once."""
        return cls(materialize(labelled), rule)

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, with their train/test ``split`` and ``complete`` flag."""
        split_label = _split_label(self._ranking.is_before(self.cut))
        return self._ranking.rows.withColumns(
            {"split": split_label, "complete": has_all_features()}
        )

    @cached_property
    def train(self) -> DataFrame:
        """The complete rows before the split point."""
        return self.complete_between(0, self.cut)

    @cached_property
    def test(self) -> DataFrame:
        """The complete rows at or after the split point."""
        return self.complete_between(self.cut, self.count)

    @cached_property
    def sizes(self) -> tuple[int, int]:
        """The row counts of ``train`` and ``test``."""
        counts = dict(self.rows.where("complete").groupBy("split").count().collect())
        return counts.get("train", 0), counts.get("test", 0)

    def complete_between(self, start: int, end: int) -> DataFrame:
        """Return the complete rows from position ``start`` (inclusive) to ``end`` (exclusive)."""
        in_range = ~self._ranking.is_before(start) & self._ranking.is_before(end)
        return self._ranking.rows.where(in_range & has_all_features())


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")
