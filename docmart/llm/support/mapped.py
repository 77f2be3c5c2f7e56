"""Arrays that tasks write to a shared directory and workers then memory-map."""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from docmart.session import new_work_dir
from docmart.sources.files import HadoopFileSystems

_FILE_SCHEME = "file:"


@dataclass(frozen=True)
class ArrayStore:
    """Stores named sets of arrays, each in one uncompressed Arrow file.

    Files on a mounted file system are memory-mapped in place. For other file systems, ``publish`` has Spark
    distribute them to the executors. In both cases, workers on the same machine share the mapped pages.
    """

    location: str

    @classmethod
    def new(cls, spark: SparkSession) -> ArrayStore:
        return cls(HadoopFileSystems(spark).absolute(new_work_dir(spark)))

    def write(self, name: str, **arrays: np.ndarray) -> None:
        """Write the arrays to a file atomically, so that task retries are safe."""
        if self.location.startswith(_FILE_SCHEME):
            filesystem = fs.LocalFileSystem()
            directory = self.location.removeprefix(_FILE_SCHEME)
        else:
            filesystem, directory = fs.FileSystem.from_uri(
                self.location.replace("s3a://", "s3://")
            )
        columns = [
            pa.LargeListArray.from_arrays([0, len(values)], pa.array(values))
            for values in arrays.values()
        ]
        batch = pa.record_batch(columns, list(arrays))
        temp_path = f"{directory}/.{uuid.uuid4().hex}"
        filesystem.create_dir(directory)
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, f"{directory}/{name}.arrow")

    def publish(self, spark: SparkSession) -> None:
        """Make the files available to executors. Call once, after the last ``write`` and before the first ``read``."""
        if not self.location.startswith(_FILE_SCHEME) and HadoopFileSystems(
            spark
        ).exists(self.location):
            spark.sparkContext.addFile(self.location, recursive=True)

    def read(self, name: str) -> dict[str, np.ndarray]:
        if self.location.startswith(_FILE_SCHEME):
            return _memory_map_arrays(
                f"{self.location.removeprefix(_FILE_SCHEME)}/{name}.arrow"
            )
        return _memory_map_arrays(
            f"{SparkFiles.get(posixpath.basename(self.location))}/{name}.arrow"
        )


@lru_cache(maxsize=16_384)
def _memory_map_arrays(path: str) -> dict[str, np.ndarray]:
    with pa.memory_map(path) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
