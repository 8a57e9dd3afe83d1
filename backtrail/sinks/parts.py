"""Versioned Parquet tables with atomic, idempotent writes.

Restartable jobs need all-or-nothing writes. Each write goes to a new directory and is committed
once a small version file references it. Nothing is overwritten, so concurrent readers are
unaffected. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from backtrail.operators.skew import LookupTable
from backtrail.session import broadcast_bytes, retained_versions, materialize
from backtrail.sinks.files import (
    UniquePath,
    exists,
    list_names,
    read_json,
    get_size_bytes,
    write_json,
)

# A directory of Parquet files and its size in bytes.
Layer = tuple[str, int]


@dataclass(frozen=True)
class _TableVersion:
    """Table snapshot: committed ``batches`` as ID ranges, ``layers`` per segment, oldest first."""

    number: int = -1
    batches: list[list[int]] = field(default_factory=list)
    schema: dict | None = None
    layers: dict[str, list[Layer]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    Without a ``key`` the table is append-only. It is partitioned by ``segment``, an integer
    expression that must be derived from the key if there is one, and sorted by ``order``. A batch
    adds one layer to each segment it has rows for and leaves the others untouched. When a segment
    exceeds ``max_layers``, its newest layers are compacted; a large layer is rewritten only once
    the newer layers add up to its size.

    Directories written by this instance are deleted once no retained version references them; see
    :func:`backtrail.session.retained_versions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        segment: Column | None = None,
        order: Sequence[str] = (),
        max_layers: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.segment = segment
        self.order = order
        self.max_layers = max_layers
        self._known = _TableVersion()
        self._last_needed: dict[UniquePath, int] = {}

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if nothing has been written."""
        return max((last for _, last in self._current().batches), default=None)

    def notes(self) -> dict:
        """Return the JSON metadata committed with the batches."""
        return self._current().notes

    def is_next(self, batch_id: int) -> bool:
        """Return True for a new batch and False for a committed one; raise if it was skipped."""
        batches = self._current().batches
        if not batches or batch_id > batches[-1][1]:
            return True
        if any(first <= batch_id <= last for first, last in batches):
            return False
        raise ValueError(f"batch {batch_id} cannot follow batch {batches[-1][1]}")

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int,
        cleared: DataFrame | None = None,
        **notes: object,
    ) -> bool:
        """Commit a batch and return True, or return False if it is already committed.

        Existing rows for the keys in ``cleared`` are deleted even if ``rows`` has no replacements.
        """
        if not self.is_next(batch_id):
            return False
        batch = rows.withColumn("is_live", lit(True))
        if cleared is not None:
            tombstones = cleared.select(*self.key, lit(False).alias("is_live"))
            batch = batch.unionByName(tombstones, allowMissingColumns=True)
        batch = batch.withColumn("batch_no", lit(batch_id).cast("long"))

        old = self._current()
        batches = [*old.batches, [batch_id, batch_id]]
        if old.batches and old.batches[-1][1] + 1 == batch_id:
            batches[-2:] = [[old.batches[-1][0], batch_id]]
        added = self._write(batch).items()
        layers = old.layers | {
            seg: [*old.layers.get(seg, []), *layer] for seg, layer in added
        }
        layers |= self._merge_crowded(layers, batch.schema)
        new = _TableVersion(
            old.number + 1, batches, batch.schema.jsonValue(), layers, old.notes | notes
        )
        write_json(self.spark, self._version_file(new.number), asdict(new))
        self._known = new
        self._remove_unneeded(new)
        return True

    def read(
        self,
        predicate: Callable[[int], bool] | None = None,
        through_batch: int | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally pruned to segments whose ID satisfies ``predicate``.

        ``through_batch`` excludes rows written by later batches.
        """
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        segments = [
            layers
            for seg, layers in version.layers.items()
            if not predicate or predicate(int(seg))
        ]
        df = self._newest(segments, StructType.fromJson(version.schema)).filter(
            "is_live"
        )
        if through_batch is not None:
            df = df.filter(col("batch_no") <= through_batch)
        return df.drop("is_live", "batch_no")

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number}.json"

    def _current(self) -> _TableVersion:
        """Return the latest version. Numbers are consecutive, so no directory listing is needed."""
        number, stride = self._known.number, 1
        while stride:
            if exists(self.spark, self._version_file(number + stride)):
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        if number != self._known.number:
            self._known = _TableVersion(
                **read_json(self.spark, self._version_file(number))
            )
        return self._known

    def _write(self, rows: DataFrame) -> dict[str, list[Layer]]:
        """Write the rows to a new directory and return one layer per non-empty segment."""
        if self.segment is None:
            rows = rows.withColumn("segment", lit(0))
        else:
            rows = rows.withColumn("segment", coalesce(self.segment, lit(0)))
            rows = rows.hint("rebalance", "segment").sortWithinPartitions(
                "segment", *self.order
            )
        folder = UniquePath(self.spark, f"{self.path}/data")
        rows.write.partitionBy("segment").parquet(folder.path)
        self._last_needed[folder] = -1
        layers = {}
        for name in list_names(self.spark, folder.path):
            if name.startswith("segment="):
                size = get_size_bytes(self.spark, f"{folder.path}/{name}")
                layers[name.removeprefix("segment=")] = [
                    (f"{folder.name}/{name}", size)
                ]
        return layers

    def _newest(self, segments: Sequence[list[Layer]], schema: StructType) -> DataFrame:
        """Return the rows and tombstones of each key's latest batch within the given layers.

        For a large table, only rows whose key may have changed are shuffled. For a small table,
        finding those rows is not worth the extra Spark jobs.
        """

        def scan(layers: Iterable[Layer]) -> DataFrame:
            paths = [f"{self.path}/data/{folder}" for folder, _ in layers]
            return self.spark.read.schema(schema).parquet(*paths)

        df = scan(layer for layers in segments for layer in layers)
        delta_layers = [layer for layers in segments for layer in layers[1:]]
        if not self.key or not delta_layers:
            return df
        latest = (
            scan(delta_layers)
            .groupBy(*self.key)
            .agg(F.max("batch_no").alias("newest_no"))
        )
        if sum(size for layers in segments for _, size in layers) < broadcast_bytes(
            self.spark
        ):
            joined = df.join(latest, self.key, "left")
        else:
            joined = LookupTable(materialize(latest), self.key).join_to(
                df, "left", few_match=True
            )
        is_latest = col("batch_no") == coalesce("newest_no", "batch_no")
        return joined.filter(is_latest).select(*df.columns)

    def _merge_crowded(
        self, layers: dict[str, list[Layer]], schema: StructType
    ) -> dict[str, list[Layer]]:
        """Compact the newest layers of segments over ``max_layers`` and return their new layers."""
        exempt = {
            seg: _layers_exempt_from_compaction(stack)
            for seg, stack in layers.items()
            if len(stack) > self.max_layers
        }
        if not exempt:
            return {}
        df = self._newest(
            [layers[seg][len(older) :] for seg, older in exempt.items()], schema
        )
        segment = lit(0) if self.segment is None else self.segment
        needs_tombstones = segment.isin(
            [int(seg) for seg, older in exempt.items() if older]
        )
        compacted = self._write(df.filter(col("is_live") | needs_tombstones))
        return {seg: [*older, *compacted.get(seg, [])] for seg, older in exempt.items()}

    def _remove_unneeded(self, version: _TableVersion) -> None:
        referenced = {
            layer[0].partition("/")[0]
            for layers in version.layers.values()
            for layer in layers
        }
        oldest_retained = version.number - retained_versions(self.spark)
        for folder, last_referenced in list(self._last_needed.items()):
            if folder.name in referenced:
                self._last_needed[folder] = version.number
            elif last_referenced < oldest_retained:
                folder.remove()
                del self._last_needed[folder]


def _layers_exempt_from_compaction(layers: list[Layer]) -> list[Layer]:
    """Return the oldest layers, for as long as each is larger than all newer layers combined."""
    count = 0
    while count < len(layers) - 2 and layers[count][1] > sum(
        n for _, n in layers[count + 1 :]
    ):
        count += 1
    return layers[:count]


def require_batch_committed(
    first_sink: UpsertTable, last_sink: UpsertTable, batch_id: int
) -> None:
    """Raise if ``batch_id`` would skip a batch in ``first_sink`` that ``last_sink`` still lacks."""
    if (started_batch_id := first_sink.last_batch()) not in (
        batch_id,
        last_sink.last_batch(),
    ):
        raise ValueError(
            f"delivery {started_batch_id} is unfinished; apply it again first"
        )
