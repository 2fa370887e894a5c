"""A folder of versioned Parquet tables with atomic replace and append.

Layout of one table::

    <root>/<table>/parts/<part>/        Parquet files written by one Spark job
    <root>/<table>/_versions/<n>.json   manifest: parts, schema and metadata

A version becomes visible only when its manifest is renamed into place, after
every part it lists has been written completely.  Readers take the highest
version, so a table being replaced reads as either the old or the new version,
never a mix, and a failed write leaves the previous version in force.  An
append writes one new part and lists it with the old ones, so existing rows
are never rewritten.  One writer per table is assumed.

All file operations go through the Hadoop FileSystem of the session, so the
root can live on HDFS, an object store or a local disk alike.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MANIFESTS = "_versions"
_PARTS = "parts"
# Manifest metadata of a partitioned table: partition value -> its part paths.
PARTITIONS = "partitions"
#: Stored facts are mostly keys and amounts, which this codec packs much tighter than the default one.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Snapshot:
    """One committed version of a table."""

    table: str
    version: int
    parts: tuple[str, ...]
    schema: T.StructType
    meta: dict = field(default_factory=dict)


class Warehouse:
    """Versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._io = jvm.org.apache.commons.io.IOUtils

    # ----------------------------------------------------------------- paths
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _manifest_dir(self, table: str) -> str:
        return f"{self.table_dir(table)}/{_MANIFESTS}"

    def _new_part(self, table: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.table_dir(table)}/{_PARTS}/{stamp}-{uuid.uuid4().hex[:12]}"

    # -------------------------------------------------------------- manifests
    def _versions(self, table: str) -> list[int]:
        mdir = self._Path(self._manifest_dir(table))
        if not self._fs.exists(mdir):
            return []
        out = []
        for status in self._fs.listStatus(mdir):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_manifest(self, table: str, version: int, body: dict) -> None:
        mdir = self._manifest_dir(table)
        final = self._Path(f"{mdir}/{version:012d}.json")
        tmp = self._Path(f"{mdir}/.{version:012d}.{uuid.uuid4().hex}.tmp")
        self._fs.mkdirs(self._Path(mdir))
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(body).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise RuntimeError(
                f"table {table}: version {version} was committed by another writer"
            )

    def snapshot(self, table: str, version: int | None = None) -> Snapshot | None:
        """The newest committed version of ``table`` (or ``version``), or None."""
        versions = self._versions(table)
        if not versions:
            return None
        v = versions[-1] if version is None else version
        body = json.loads(
            self._read_text(f"{self._manifest_dir(table)}/{v:012d}.json")
        )
        return Snapshot(
            table=table,
            version=v,
            parts=tuple(body["parts"]),
            schema=T.StructType.fromJson(json.loads(body["schema"])),
            meta=body.get("meta", {}),
        )

    def exists(self, table: str) -> bool:
        return bool(self._versions(table))

    # ------------------------------------------------------------------ write
    def commit(
        self, table: str, parts: list[str], schema: T.StructType, meta: dict | None = None
    ) -> Snapshot:
        """Make a new version listing ``parts`` visible, atomically."""
        versions = self._versions(table)
        version = (versions[-1] + 1) if versions else 1
        body = {"parts": parts, "schema": schema.json(), "meta": meta or {}}
        self._write_manifest(table, version, body)
        return Snapshot(table, version, tuple(parts), schema, meta or {})

    def write_part(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet visible part of ``table``; return its path."""
        part = self._new_part(table)
        df.write.mode("errorifexists").parquet(part, compression=COMPRESSION)
        return part

    def write_split(self, table: str, df: DataFrame, by: str) -> dict[str, str]:
        """Write ``df`` in one job as new parts, one per value of string column ``by``.

        ``by`` itself is not stored.  Returns value -> part path for the
        values present.
        """
        part = self._new_part(table)
        df.write.mode("errorifexists").partitionBy(by).parquet(part, compression=COMPRESSION)
        out = {}
        if not self._fs.exists(self._Path(part)):
            return out
        for status in self._fs.listStatus(self._Path(part)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{by}="):
                out[name.split("=", 1)[1]] = f"{part}/{name}"
        return out

    def replace(
        self,
        table: str,
        df: DataFrame,
        schema: T.StructType | None = None,
        meta: dict | None = None,
    ) -> Snapshot:
        """Drop-and-recreate ``table`` from ``df`` as one atomic new version.

        With ``schema`` the result is cast to it by name first.  If the write
        fails, no manifest is written and the old version stays in force.
        """
        if schema is not None:
            df = conform(df, schema)
        part = self.write_part(table, df)
        return self.commit(table, [part], df.schema, meta)

    def append(
        self, table: str, df: DataFrame, meta: dict | None = None
    ) -> Snapshot:
        """Add ``df``'s rows to ``table`` without rewriting the stored parts."""
        current = self.snapshot(table)
        if current is None:
            raise ValueError(f"table {table} does not exist")
        df = conform(df, current.schema)
        part = self.write_part(table, df)
        merged_meta = dict(current.meta)
        merged_meta.update(meta or {})
        return self.commit(table, list(current.parts) + [part], current.schema, merged_meta)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        by: str,
        base: Snapshot | None = None,
        meta: dict | None = None,
    ) -> Snapshot:
        """Write ``df`` split by column ``by``, replacing only the partitions it holds.

        Partitions of ``base`` that ``df`` has no rows for are listed again
        unchanged, so a merge that touches a few months rewrites only those
        months.  The new version becomes visible atomically, as with
        :meth:`replace`; ``by`` is not stored as a column.
        """
        partitions = dict(base.meta.get(PARTITIONS, {})) if base is not None else {}
        for value, path in self.write_split(table, df, by).items():
            partitions[value] = [path]
        schema = T.StructType([f for f in df.schema.fields if f.name != by])
        parts = [p for value in sorted(partitions) for p in partitions[value]]
        return self.commit(table, parts, schema, dict(meta or {}, **{PARTITIONS: partitions}))

    def read_partitions(self, snap: Snapshot, values) -> DataFrame:
        """Only the named partitions of a partitioned snapshot."""
        stored = snap.meta.get(PARTITIONS, {})
        paths = [p for v in sorted({str(v) for v in values}) for p in stored.get(v, [])]
        if not paths:
            return self.spark.createDataFrame([], snap.schema)
        return self.spark.read.schema(snap.schema).parquet(*paths)

    def create_empty(self, table: str, schema: T.StructType) -> Snapshot:
        """Create (or replace with) an empty table of ``schema``."""
        return self.commit(table, [], schema, {})

    # ------------------------------------------------------------------- read
    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Rows of the newest complete version of ``table``."""
        snap = self.snapshot(table, version)
        if snap is None:
            raise FileNotFoundError(f"no committed version of table {table}")
        return self.read_snapshot(snap)

    def read_snapshot(self, snap: Snapshot) -> DataFrame:
        if not snap.parts:
            return self.spark.createDataFrame([], snap.schema)
        return self.spark.read.schema(snap.schema).parquet(*snap.parts)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast them to its types.

    Columns of ``schema`` that ``df`` lacks become typed NULLs, as an
    ``INSERT`` with a column list leaves omitted columns NULL.
    """
    from pyspark.sql import functions as F

    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        expr = F.col(src) if src is not None else F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data.

    It is ``spark.checkpoint.dir`` as the session names it.  Callers that run
    without one (a local test) must set the checkpoint directory first.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        # SparkContext appends a per-application folder; use its parent.
        return sc_dir.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a shared folder for checkpoints "
        "and warehouse runs"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point SparkContext checkpoints at the shared folder if not done yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))


def run_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    """A fresh warehouse folder for one job run, inside the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    root = f"{shared_folder(spark)}/starwright/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
    return Warehouse(spark, root)
