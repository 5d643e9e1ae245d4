"""A merge-on-read Parquet table whose write cost scales with the batch size rather than the table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablegate.operators.grouping import reduce_by_key
from tablegate.runtime.files import StoragePath
from tablegate.runtime.frames import create_small_df
from tablegate.sources.swaps import REPLACED
from tablegate.sources.tables import write_table


class _Part(NamedTuple):
    """A directory containing the merges numbered ``first`` through ``last``."""

    first: int
    last: int

    def __str__(self) -> str:
        return f"{self.first:010d}-{self.last:010d}"

    def covers(self, other: "_Part") -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


@dataclass(frozen=True, eq=False)
class MergedTable:
    """A single-writer table updated by merges with increasing merge numbers.

    ``combine`` reduces rows to one per key and must give the same result regardless of earlier partial reductions.
    Each merge writes its reduced rows as a new part without modifying existing ones. Similarly sized parts are
    periodically compacted, so part count and write amplification grow logarithmically with table size. Each part is
    committed with a single rename, so readers always see a consistent table, even after an interrupted write.

    Set ``key`` if it is nearly unique among incoming rows. Parts are then written using ``reduce_by_key``.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    parts_per_compaction: int = 8
    key: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return one row per key. Filters on the key are pushed down to the file scan."""
        parts = self._parts()
        return self.combine(self._load(parts)) if len(parts) > 1 else self._load(parts)

    def versions(self) -> DataFrame:
        """Return the uncombined rows of all parts. Filter these first to look up a few keys without a shuffle."""
        return self._load(self._parts())

    def next_number(self) -> int:
        """Return the highest committed merge number plus one, or 0 if nothing has been merged."""
        return max((part.last for part in self._parts()), default=-1) + 1

    def merge(self, batch_df: DataFrame, merge_number: int) -> None:
        """Merge a batch, skipping it if this merge number or a higher one is already committed."""
        if merge_number >= self.next_number():
            self._write(_Part(merge_number, merge_number), batch_df)
        self._compact()

    def _compact(self) -> None:
        """Compact the newest parts, starting from the first that is no larger than all later parts combined."""
        parts = self._parts()
        if len(parts) < self.parts_per_compaction:
            return
        sizes = [self._at(part).size() for part in parts]
        candidates = next(
            (
                parts[index:]
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            [],
        )
        if len(candidates) >= self.parts_per_compaction:
            # Parts superseded by the previous compaction were retained until now for in-flight readers.
            for superseded in set(self._folders()) - set(parts):
                self._at(superseded).rename(self._at(f"{REPLACED}/{superseded}"))
            self._write(
                _Part(candidates[0].first, candidates[-1].last), self._load(candidates)
            )

    def _folders(self) -> list[_Part]:
        return [
            _Part(*map(int, name.split("-")))
            for name in StoragePath(self.spark, self.path).visible_names()
        ]

    def _parts(self) -> list[_Part]:
        all_parts = self._folders()
        return [
            part
            for part in all_parts
            if not any(other.covers(part) for other in all_parts)
        ]

    def _write(self, part: _Part, df: DataFrame) -> None:
        combined_df = (
            reduce_by_key(df, self.key, self.combine) if self.key else self.combine(df)
        )
        write_table(
            combined_df.to(StructType.fromDDL(self.schema)), f"{self.path}/{part}"
        )

    def _load(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{part}" for part in parts)
        )

    def _at(self, subpath: _Part | str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{subpath}")
