"""Tables that grow by one part per trigger, with old parts merged as they pile up.

A part is a folder ``part=<tier>_<first>_<last>`` that holds what triggers
``first`` to ``last`` added. A trigger writes tier 0. Once ``FAN_IN`` parts of
a tier have gathered, they are rewritten as one part of the next tier, so a
folder never holds more than a few dozen parts, and every row is rewritten only
as often as the logarithm of the stream's age. Only parts of earlier triggers
are merged: those are complete, as Spark never repeats them. A trigger that is
repeated replaces its own part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.streams import list_children, remove

PART = "part"
FAN_IN = 16


def write_part(rows: DataFrame, path: str, name: str, partition_by: Sequence[str] = ()) -> None:
    """Write a part below each value of ``partition_by``; a part of the same name is replaced in one step."""
    writer = rows.withColumn(PART, F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by, PART).parquet(path)


def trigger_part(epoch_id: int) -> str:
    return f"0_{epoch_id}_{epoch_id}"


def read_folders(spark: SparkSession, folders: Iterable[str], schema: str) -> DataFrame:
    """Rows of some folders of Parquet files; nothing else is listed."""
    folders = list(folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


@dataclass
class PartFolder:
    """One folder of parts, and what this run knows of it."""

    path: str
    _own: set[str] = field(default_factory=set, repr=False)
    _replaced: dict[str, int] = field(default_factory=dict, repr=False)  # by the trigger that merged them

    def current(self, spark: SparkSession, before: int | None = None) -> list[str]:
        """Names of the parts that together hold every trigger (before one) once, oldest first."""
        found = [tuple(map(int, name.removeprefix(f"{PART}=").split("_"))) for name in list_children(spark, self.path) if name.startswith(f"{PART}=")]
        kept: list[tuple[int, int, int]] = []
        for tier, first, last in sorted(found, reverse=True):
            if (before is None or last < before) and not any(first <= b and a <= last for _, a, b in kept):
                kept.append((tier, first, last))
        return ["_".join(map(str, p)) for p in sorted(kept, key=lambda p: p[1])]

    def folders(self, names: Iterable[str]) -> list[str]:
        return [f"{self.path}/{PART}={name}" for name in names]

    def wrote(self, name: str) -> None:
        self._own.add(name)

    def merge_old(self, spark: SparkSession, before: int, schema: str, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge the parts of every tier that has gathered enough, as of the triggers before ``before``.

        Parts that a merge replaces are removed by a later trigger, as what was
        read from them may still be computed again, and only if this run wrote
        them.
        """
        for old in [part for part, at in self._replaced.items() if at < before]:
            remove(spark, f"{self.path}/{PART}={old}")
            del self._replaced[old]
        tier = 0
        while len(parts := [p for p in self.current(spark, before) if int(p.split("_")[0]) == tier]) >= FAN_IN:
            name = f"{tier + 1}_{parts[0].split('_')[1]}_{parts[-1].split('_')[2]}"
            write_part(combine(read_folders(spark, self.folders(parts), schema)), self.path, name)
            self._replaced |= {part: before for part in parts if part in self._own}
            self._own = self._own.difference(parts) | {name}
            tier += 1


@dataclass
class SlotTable:
    """Rows by slots of time; a trigger opens only the slots that it asks for."""

    path: str
    slot: str
    schema: str
    _slots: dict[object, PartFolder] = field(default_factory=dict, repr=False)

    def _folder(self, slot: object) -> PartFolder:
        return self._slots.setdefault(slot, PartFolder(f"{self.path}/{self.slot}={slot}"))

    def read(self, spark: SparkSession, slots: Iterable[object], before: int | None = None) -> DataFrame:
        """What triggers (before one) added to these slots."""
        there = set(list_children(spark, self.path))
        found = [self._folder(s) for s in slots if f"{self.slot}={s}" in there]
        return read_folders(spark, [path for f in found for path in f.folders(f.current(spark, before))], self.schema)

    def add(self, rows: DataFrame, slots: Iterable[object], epoch_id: int) -> None:
        """Add a trigger's rows, which carry their slot in a column and lie in ``slots``."""
        names = [f.split()[0] for f in self.schema.split(", ")]
        write_part(rows.select(*names, self.slot), self.path, trigger_part(epoch_id), [self.slot])
        for folder in map(self._folder, slots):
            folder.wrote(trigger_part(epoch_id))
            folder.merge_old(rows.sparkSession, epoch_id, self.schema, lambda old: old)


@dataclass
class KeyedState:
    """State per key that a caller's function folds, kept as parts.

    ``fold`` turns rows of ``schema`` into one row for each piece of state. It
    must give the same result when it is applied to parts of the rows first and
    then to what that gave, in any order: sums, the newest row of a key, and
    intervals that merge are such functions. A trigger then writes only the
    keys that its own rows touch, and rows that come late change the state as
    if they had come in time.
    """

    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def __post_init__(self) -> None:
        self._parts = PartFolder(self.path)

    def add(self, rows: DataFrame, epoch_id: int) -> None:
        """Fold a trigger's rows into the state; a trigger that is repeated counts once."""
        self._parts.merge_old(rows.sparkSession, epoch_id, self.schema, self.fold)
        write_part(self.fold(rows), self.path, trigger_part(epoch_id))
        self._parts.wrote(trigger_part(epoch_id))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The state after all triggers, or after those before one."""
        return self.fold(read_folders(spark, self._parts.folders(self._parts.current(spark, before)), self.schema))
