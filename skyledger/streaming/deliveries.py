"""Replay stored readings in arrival order for order-sensitive streaming queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.store import Version
from skyledger.sources.workspace import Workspace
from skyledger.streaming.runner import LandingZone, SourceChangedError

_UNLIMITED_FILES = 2**31 - 1


class DeliverySimulator:
    """Split ``observations`` into equal ``row_id`` ranges and deliver them one at a time, each as any number of files.

    A query that lands delivery ``n + 1`` before finishing batch ``n`` reads exactly one delivery per micro-batch,
    even after a restart. The last delivery is empty and triggers a batch that applies the final watermark.
    """

    def __init__(self, workspace: Workspace, name: str, count: int):
        split_metadata = {
            "fingerprint": workspace.fingerprint("observations"),
            "count": count,
        }
        self._version = workspace.outputs.find(name)
        if self._version is None:
            with workspace.outputs.publish(
                name, cut_from=split_metadata
            ) as self._version:
                _split_into_deliveries(workspace, self._version, count)
        elif self._version.notes["cut_from"] != split_metadata:
            raise SourceChangedError(
                "other deliveries were streamed before; replay into a new output folder"
            )

    @property
    def landing(self) -> LandingZone:
        return LandingZone(f"{self._version.path}/landed", _UNLIMITED_FILES)

    def land(self, index: int) -> None:
        """Move the delivery at ``index`` to the landing zone. Do nothing if it has already landed or does not exist."""
        fs, path = self._version.files, self._version.path
        for partition_dir in self._version.notes["folders"][index : index + 1]:
            if fs.exists(f"{path}/waiting/{partition_dir}"):
                fs.move(
                    f"{path}/waiting/{partition_dir}", f"{path}/landed/{partition_dir}"
                )


def delivery_index(readings: DataFrame, count: int) -> Column:
    """Assign each reading to one of ``count`` equal ``row_id`` ranges and return the range's zero-based index."""
    min_id, max_id = readings.selectExpr(
        "coalesce(min(row_id), 0)", "coalesce(max(row_id), 0)"
    ).first()
    return F.expr(
        f"({count} * (CAST(row_id AS decimal(20)) - {min_id}BD)) div {max_id - min_id + 1}BD"
    )


def _split_into_deliveries(workspace: Workspace, version: Version, count: int) -> None:
    readings = workspace.source("observations")
    staging_dir = f"{version.path}/waiting"
    readings.withColumn("delivery", delivery_index(readings, count)).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    readings.limit(0).write.parquet(f"{staging_dir}/delivery={count}")
    staged_names = version.files.names(staging_dir)
    version.notes["folders"] = [
        partition_dir
        for n in range(count + 1)
        if (partition_dir := f"delivery={n}") in staged_names
    ]
    version.files.make_folder(f"{version.path}/landed")
