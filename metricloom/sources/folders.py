"""Folders on any Hadoop-compatible file system, and the cluster's shared scratch storage."""

import re
import tempfile
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from metricloom.sources.schemas import Schema, to_ddl

# Marker, checksum and staging files that a write leaves alongside a table's data files.
_WRITER_METADATA_PATTERN = (
    r"_SUCCESS|_temporary|(_common)?_metadata|__magic.*|\.spark-staging-.*|\..*\.crc"
)


@dataclass(frozen=True)
class Folder:
    """A path, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        fs, path = self._resolve()
        if not fs.mkdirs(path):
            raise OSError(f"could not create {self.path}")
        return self

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the small text file at this path."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write text to the file at this path, overwriting any existing content."""
        fs, path = self._resolve()
        with closing(fs.create(path, True)) as file:
            file.write(text.encode())

    def read(
        self, schema: Schema, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read this Parquet folder, or only the named partitions. Missing paths yield no rows."""
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                (self / name).path
                for name in set(partitions).intersection(self.names())
            ]
        if not paths:
            columns = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
            ]
            return self.spark.range(1).selectExpr(*columns).limit(0)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite this folder with ``df`` as Parquet, and read it back."""
        self.require_replaceable("parquet", partition_by)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path)
        return self.read(dict(df.dtypes))

    def require_replaceable(
        self, suffix: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Raise if the folder has entries other than Spark output for this format and layout."""
        data_pattern = (
            f"{re.escape(partition_by[0])}=.*"
            if partition_by
            else rf"part-.*\.{suffix}"
        )
        for name in self.names():
            if not re.fullmatch(f"{data_pattern}|{_WRITER_METADATA_PATTERN}", name):
                raise ValueError(f"will not replace {self.path}, which holds {name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path


def create_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named folder path that every executor can access."""
    return Folder(spark, _get_checkpoint_root(spark)) / f"{prefix}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a temporary work folder and delete it on exit. Results must not depend on it."""
    folder = create_work_folder(spark, "scratch").create()
    try:
        yield folder
    finally:
        fs, path = folder._resolve()
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse, in storage that survives executor loss.

    Intended for small aggregates. Write per-user data to a ``Folder`` as Parquet instead.
    """
    sc = df.sparkSession.sparkContext
    root = _get_checkpoint_root(df.sparkSession)
    # Spark only applies the setting automatically if it was set before the context started.
    if urlparse(root).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(root)
    return df.checkpoint()


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="metricloom-"))
    return sc.getCheckpointDir()
