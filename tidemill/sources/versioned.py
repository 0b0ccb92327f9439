"""Versioned tables made of immutable Parquet files.

A table at ``path`` holds three kinds of ordinary Parquet datasets, all
written by Spark:

* ``data/<version>-<id>/`` - data files.  Every write goes to a new folder and
  no file is ever changed or overwritten, so readers of an older version are
  never disturbed.
* ``_files/version=<n>/<id>/`` - one row per data file of version ``n``: path,
  row count, byte size and, per statistics column, minimum, maximum and null
  count.  It is both the version's file list and the index used to skip files.
* ``_damaged/version=<n>/`` - one row for each version that lost data files to an
  erasure; reading such a version is an error.
* ``_history/version=<n>/`` - one row per version committed at once, ``n`` being the first: operation, row and file
  counts, files added and removed, schema, properties and parameters.  It is
  written last and is the commit: a job stopped before it leaves the previous
  version current.

A merge can also be put on record only: its version keeps the data files of the
one before and names change files, which hold the merged rows and lie in
``data``, too.  Readers apply them, so a small merge costs what it changes and
not the files that its rows are spread over.

One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.operators import merge


class VersionNotFoundError(ValueError):
    """The requested version of a table does not exist."""


class VersionDamagedError(ValueError):
    """The requested version of a table has lost data files, so it can't be read in full."""


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("operation", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_files", T.LongType()),
        T.StructField("files_added", T.LongType()),
        T.StructField("files_removed", T.LongType()),
        T.StructField("files_path", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("stats_columns", T.ArrayType(T.StringType())),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
        # Data folders whose files are all in the version, and whether it has others, too.
        T.StructField("whole_folders", T.ArrayType(T.StringType())),
        T.StructField("has_loose_files", T.BooleanType()),
        # For merges on record: the last version without any, their key, and the change files that this version adds.
        T.StructField("recorded_since", T.LongType()),
        T.StructField("change_key", T.ArrayType(T.StringType())),
        T.StructField("change_files", T.ArrayType(T.StringType())),
        # Versions committed at once share a folder named for the first; this is the distance to it.
        T.StructField("after_first", T.LongType()),
    ]
)

_HISTORY_WITH_VERSION = T.StructType([T.StructField("version", T.LongType())] + HISTORY_SCHEMA.fields)

FILE_COLUMN = "file_path"
MERGED_IN = "__merged_in"  # version that a row of a change file belongs to


def file_path() -> Column:
    """The path of a scanned row's file as readers take it; Spark reports it URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def file_statistics(data: DataFrame, stats_columns: Sequence[str]) -> DataFrame:
    """Per data file of a file scan: row count, byte size and key range statistics.

    Only the statistics columns and the hidden ``_metadata`` column are read,
    so the scan is narrow; it runs as a partial and a final aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in stats_columns:
        aggs += [
            F.min(c).alias(f"min_{c}"),
            F.max(c).alias(f"max_{c}"),
            F.sum(F.col(c).isNull().cast("long")).alias(f"n_null_{c}"),
        ]
    return (
        data.select(
            file_path().alias(FILE_COLUMN),
            F.col("_metadata.file_size").alias("file_size"),
            *stats_columns,
        )
        .groupBy(FILE_COLUMN, "file_size")
        .agg(*aggs)
    )


class VersionedTable:
    """A table of immutable Parquet files with numbered versions and a history."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._entries: list[Row] | None = None
        self._damaged: set[int] | None = None
        self._written: list[str] = []  # data folders made by this object

    # -- metadata -----------------------------------------------------------------
    #
    # The history is read once and then kept in step with this object's own
    # commits; ``refresh`` rereads it when another writer may have committed.

    def refresh(self) -> None:
        """Forget the cached history; the next metadata call rereads it."""
        self._entries = self._damaged = None

    def _file_system(self, path: str) -> tuple[JavaObject, JavaObject]:
        """The file system that holds ``path``, and the path in its terms."""
        own = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return own.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), own

    def _exists(self, path: str) -> bool:
        files, own = self._file_system(path)
        return files.exists(own)

    def _history_entries(self) -> list[Row]:
        if self._entries is None:
            history = f"{self.path}/_history"
            rows = self.spark.read.schema(_HISTORY_WITH_VERSION).parquet(history).collect() if self._exists(history) else []
            rows = [Row(**r.asDict() | {"version": r.version + (r.after_first or 0)}) for r in rows]
            self._entries = sorted(rows, key=lambda r: r.version, reverse=True)
        return self._entries

    def entries(self) -> list[Row]:
        """History rows of all versions, newest first, as driver-side values (one per version)."""
        return list(self._history_entries())

    def history(self) -> DataFrame:
        """One row per committed version, newest first."""
        rows = [r.asDict() for r in self._history_entries()]
        return self.spark.createDataFrame(rows, _HISTORY_WITH_VERSION).orderBy(F.desc("version"))

    def latest_version(self) -> int | None:
        entries = self._history_entries()
        return int(entries[0].version) if entries else None

    def damaged_versions(self) -> set[int]:
        """Versions that have lost data files."""
        if self._damaged is None:
            marks = f"{self.path}/_damaged"
            rows = self.spark.read.schema("version long, at timestamp_ntz").parquet(marks).collect() if self._exists(marks) else []
            self._damaged = {r.version for r in rows}
        return self._damaged

    def latest_entry(self) -> Row:
        """History row of the latest version."""
        return self._entry(None)

    def _entry(self, version: int | None) -> Row:
        entries = self._history_entries()
        if version is None:
            if not entries:
                raise VersionNotFoundError(f"table at {self.path} has no versions")
            return entries[0]
        for row in entries:
            if row.version == int(version):
                return row
        raise VersionNotFoundError(f"table at {self.path} has no version {version}")

    def schema(self, version: int | None = None) -> T.StructType:
        return T.StructType.fromJson(json.loads(self._entry(version).schema_json))

    def properties(self, version: int | None = None) -> dict[str, str]:
        return dict(self._entry(version).properties or {})

    def files(self, version: int | None = None) -> DataFrame:
        """File statistics of a version: the version's file list."""
        return self.spark.read.parquet(self._entry(version).files_path).drop("is_new")

    def change_files(self, version: int | None = None) -> list[str]:
        """Files of the merges that a version has on record only, the newest merge first."""
        entry = self._entry(version)
        if entry.recorded_since is None:
            return []
        merges = (e for e in self._history_entries() if entry.recorded_since < e.version <= entry.version)
        return [f for e in merges for f in e.change_files or []]

    def recorded_changes(self, version: int | None = None) -> DataFrame:
        """What the merges on record do to the data files together, as one batch with the version of each row."""
        schema = T.StructType([*self.schema(version), T.StructField(MERGED_IN, T.LongType())])
        rows = self.spark.read.schema(schema).parquet(*self.change_files(version))
        return merge.net_changes(rows, self._entry(version).change_key, MERGED_IN)

    def describe(self, version: int | None = None) -> DataFrame:
        """Columns of a version in declared order: position, name and simple type string."""
        rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(self.schema(version).fields)]
        return self.spark.createDataFrame(rows, "position int, col_name string, data_type string")

    def describe_extended(self, version: int | None = None) -> DataFrame:
        """Columns as (col_name, data_type, comment), then the table's location, version and properties."""
        entry = self._entry(version)
        rows = [(f.name, f.dataType.simpleString(), None) for f in self.schema(version).fields]
        rows += [("", "", None), ("Location", self.path, None), ("Version", str(entry.version), None)]
        rows += [("Table Properties", f"{k}={v}", None) for k, v in sorted((entry.properties or {}).items())]
        return self.spark.createDataFrame(rows, "col_name string, data_type string, comment string")

    # -- reads --------------------------------------------------------------------

    def read(self, version: int | None = None, with_file_path: bool = False) -> DataFrame:
        """Scan a version (the latest by default); an unknown or a damaged version is an error.

        Folders whose files all belong to the version are read as such, so only
        files from folders that it shares in part are listed one by one.  Merges
        on record are applied to the rows; those have no file path then.
        """
        entry = self._entry(version)
        if entry.version in self.damaged_versions():
            raise VersionDamagedError(f"version {entry.version} of the table at {self.path} has lost data files to an erasure")
        schema = T.StructType.fromJson(json.loads(entry.schema_json))
        paths = list(entry.whole_folders or []) if entry.n_files else []
        if entry.n_files and entry.has_loose_files is not False:
            listed = self.spark.read.parquet(entry.files_path).select(FILE_COLUMN)
            names = [_folder_name(f"{p}/") for p in paths]
            paths += [r[FILE_COLUMN] for r in listed.where(~F.element_at(F.split(FILE_COLUMN, "/"), -2).isin(names)).collect()]
        if not paths and entry.recorded_since is None:
            df = self.spark.createDataFrame([], schema)
            return df.withColumn(FILE_COLUMN, F.lit(None).cast("string")) if with_file_path else df
        df = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        if entry.recorded_since is not None:
            df = merge.upsert(df, self.recorded_changes(version).drop(MERGED_IN), entry.change_key)
            return df.withColumn(FILE_COLUMN, F.lit(None).cast("string")) if with_file_path else df
        if with_file_path:
            df = df.withColumn(FILE_COLUMN, file_path())
        return df

    def read_files(self, paths: Sequence[str], version: int | None = None) -> DataFrame:
        """Scan only the given data files of a version."""
        schema = self.schema(version)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- writes -------------------------------------------------------------------

    def write_files(self, df: DataFrame, max_records_per_file: int | None = None) -> DataFrame:
        """Write rows as new data files in a fresh folder; returns their statistics rows.

        Nothing becomes visible until ``commit`` records the files in a version.
        """
        folder = f"{self.path}/data/{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        writer = df.write
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
        writer.parquet(folder)
        self._written.append(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def commit(
        self,
        operation: str,
        new_data: DataFrame | None,
        schema: T.StructType,
        stats_columns: Sequence[str],
        kept_files: DataFrame | None = None,
        files_removed: int | Sequence[str] = 0,
        properties: Mapping[str, str] | None = None,
        parameters: Mapping[str, str] | None = None,
        whole_folder: bool = True,
    ) -> int:
        """Record a new version made of kept files of the previous version and newly written data.

        ``new_data`` is what ``write_files`` returned last, or without
        ``whole_folder`` a scan of some files that it has written.  With ``kept_files``,
        ``files_removed`` lists the others of the previous version.  File
        statistics are written first, the history row last.

        Merges on record stay so if no data is written; new data beside kept
        files must hold them, and ``files_removed`` their change files.
        """
        previous = self.latest_version()
        recorded = self.change_files() if kept_files is not None and previous is not None else []
        if recorded and new_data is not None and not set(recorded) <= set(files_removed if not isinstance(files_removed, int) else []):
            raise ValueError(f"the table at {self.path} has merges on record; bring them into its files first")
        carried = self._entry(previous) if recorded and new_data is None else None
        version = 0 if previous is None else previous + 1
        stats_columns = list(stats_columns)
        removed = [] if isinstance(files_removed, int) else list(files_removed)
        whole, loose = [], False
        if kept_files is not None and previous is not None:
            before, touched = self._entry(previous), {_folder_name(p) for p in removed}
            whole = [f for f in before.whole_folders or [] if _folder_name(f"{f}/") not in touched]
            loose = before.has_loose_files is not False or len(whole) < len(before.whole_folders)
        if new_data is not None and whole_folder:
            whole.append(self._written[-1])
        loose = loose or not whole_folder
        parts = []
        if new_data is not None:
            parts.append(file_statistics(new_data, stats_columns).withColumn("is_new", F.lit(True)))
        if kept_files is not None:
            parts.append(kept_files.withColumn("is_new", F.lit(False)))
        files_path = f"{self.path}/_files/version={version}/{uuid.uuid4().hex[:12]}"
        if parts:
            listing = parts[0]
            for p in parts[1:]:
                listing = listing.unionByName(p)
        else:
            listing = self.spark.createDataFrame([], _stats_schema(stats_columns)).withColumn("is_new", F.lit(True))
        # The listing's totals are observed while it is written: one job, not two.
        totals = Observation(f"commit_{version}_{uuid.uuid4().hex[:8]}")
        listing.coalesce(1).observe(
            totals,
            F.count(F.lit(1)).alias("n_files"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.col("is_new").cast("long")), F.lit(0)).alias("n_added"),
        ).write.parquet(files_path)
        summary = Row(**totals.get)
        entry = (
            version,
            operation,
            dt.datetime.now(),
            int(carried.n_rows if carried else summary.n_rows),
            int(summary.n_files) + (len(recorded) if carried else 0),
            int(summary.n_added),
            files_removed if isinstance(files_removed, int) else len(removed),
            files_path,
            schema.json(),
            stats_columns,
            dict(properties or {}),
            {k: str(v) for k, v in (parameters or {}).items()},
            whole,
            loose,
            carried.recorded_since if carried else None,
            carried.change_key if carried else None,
            [],
            0,
        )
        self._record([entry])
        return version

    def _record(self, entries: Sequence[tuple]) -> None:
        """Write the history rows of successive versions, which commits them."""
        record = self.spark.createDataFrame(list(entries), _HISTORY_WITH_VERSION).drop("version")
        record.coalesce(1).write.parquet(f"{self.path}/_history/version={entries[0][0]}")
        if self._entries is not None:
            self._entries[:0] = [Row(**dict(zip(_HISTORY_WITH_VERSION.names, e))) for e in reversed(entries)]

    def record_merges(
        self, changes: DataFrame, key: Sequence[str], inserted: Sequence[int], parameters: Sequence[Mapping[str, str]], rows_per_file: int = 1_000_000
    ) -> None:
        """Put merges on record, one new version each: their rows are written, the data files stay.

        The versions are committed together.

        ``changes`` has the table's columns and ``nth``, the position of a row's
        merge, which has one row per key at most.  ``inserted`` and
        ``parameters`` tell for each merge how many rows it adds to the table and
        what to note with its version.
        """
        before = self._entry(None)
        if before.recorded_since is not None and list(before.change_key) != list(key):
            raise ValueError(f"the table at {self.path} has merges on another key on record")
        first, n = before.version + 1, len(parameters)
        largest = changes.groupBy("nth").count().agg(F.max("count")).first()[0] or 0
        pieces = max(1, -(-largest // rows_per_file))  # files of one merge
        place = (F.col("nth") * pieces + F.pmod(F.xxhash64(*self.schema().names), F.lit(pieces))).cast("int")
        rows = changes.withColumn("__place", place).repartitionById(n * pieces, F.col("__place"))
        written = self.write_files(rows.select(*self.schema().names, (F.col("nth") + first).cast("long").alias(MERGED_IN)))
        files: dict[int, list[str]] = {}
        for r in written.select(MERGED_IN, file_path().alias(FILE_COLUMN)).distinct().collect():
            files.setdefault(r[MERGED_IN], []).append(r[FILE_COLUMN])
        since = before.version if before.recorded_since is None else before.recorded_since
        last, entries = before.asDict(), []
        for version, more, noted in zip(range(first, first + n), inserted, parameters, strict=True):
            own = files.get(version, [])
            last |= {
                "version": version, "operation": "MERGE", "committed_at": dt.datetime.now(), "n_rows": last["n_rows"] + more, "n_files": last["n_files"] + len(own),
                "files_added": len(own), "files_removed": 0, "parameters": {k: str(v) for k, v in noted.items()},
                "recorded_since": since, "change_key": list(key), "change_files": own, "after_first": version - first,
            }
            entries.append(tuple(last[c] for c in _HISTORY_WITH_VERSION.names))
        self._record(entries)

    def write(
        self,
        df: DataFrame,
        operation: str = "WRITE",
        stats_columns: Sequence[str] = ("customer_id",),
        properties: Mapping[str, str] | None = None,
        parameters: Mapping[str, str] | None = None,
        max_records_per_file: int | None = None,
    ) -> int:
        """Write ``df`` as the next version, replacing the visible contents; returns the version."""
        previous = self.latest_version()
        props = dict(properties) if properties is not None else (self.properties() if previous is not None else {})
        removed = 0 if previous is None else int(self._entry(previous).n_files)
        stats = [c for c in stats_columns if c in df.columns]
        new_data = self.write_files(df, max_records_per_file)
        return self.commit(operation, new_data, df.schema, stats, None, removed, props, parameters)

    def append(
        self,
        df: DataFrame,
        operation: str = "APPEND",
        stats_columns: Sequence[str] = ("customer_id",),
        parameters: Mapping[str, str] | None = None,
    ) -> int:
        """Add rows as a new version that keeps every file of the previous one."""
        if self.latest_version() is None:
            return self.write(df, operation, stats_columns, parameters=parameters)
        entry = self._entry(None)
        new_data = self.write_files(df)
        return self.commit(
            operation, new_data, self.schema(), list(entry.stats_columns or []), kept_files=self.files(),
            properties=dict(entry.properties or {}), parameters=parameters,
        )

    def files_of_versions(self) -> DataFrame:
        """Every file that some version lists: version and file path."""
        sharing: dict[str, list[int]] = {}  # versions by file list
        for e in self.entries():
            sharing.setdefault(e.files_path, []).append(e.version)
        lists = self.spark.read.schema(f"{FILE_COLUMN} string")
        listed = [lists.parquet(p).select(F.explode(F.lit(v).cast("array<long>")).alias("version"), FILE_COLUMN) for p, v in sharing.items()]
        changes = [(e.version, f) for e in self.entries() for f in self.change_files(e.version)]
        return reduce(DataFrame.union, listed + [self.spark.createDataFrame(changes, f"version long, {FILE_COLUMN} string")])

    def all_data(self, columns: Sequence[str]) -> DataFrame:
        """The given columns of every data file in the table's folder, whatever versions it is in, with its path."""
        schema = T.StructType([self.schema()[c] for c in columns])
        return self.spark.read.schema(schema).parquet(f"{self.path}/data/*").select(*columns, file_path().alias(FILE_COLUMN))

    def delete_files(self, paths: Sequence[str], damaged: Sequence[int]) -> None:
        """Delete data files for good and mark the versions that lose them.

        Only files that this object wrote can be deleted; any other is an error
        before anything is changed.  The marks come first, so no reader takes
        what is left of a version for the whole.
        """
        own = {_folder_name(f"{f}/") for f in self._written}
        foreign = [p for p in paths if _folder_name(p) not in own]
        if foreign:
            raise PermissionError(f"{len(foreign)} files were not written by this job, such as {foreign[0]}")
        if lost := sorted(set(damaged) - self.damaged_versions()):
            marks = self.spark.createDataFrame([(v, dt.datetime.now()) for v in lost], "version long, at timestamp_ntz")
            marks.coalesce(1).write.mode("append").partitionBy("version").parquet(f"{self.path}/_damaged")
            self._damaged.update(lost)
        for p in paths:
            files, own = self._file_system(p)
            files.delete(own, False)

    def set_property(self, key: str, value: str) -> int:
        """Add a version that records a table property and changes no data."""
        entry = self._entry(None)
        props = dict(entry.properties or {})
        props[key] = str(value)
        kept = self.files()
        return self.commit(
            "SET TBLPROPERTIES",
            None,
            T.StructType.fromJson(json.loads(entry.schema_json)),
            list(entry.stats_columns or []),
            kept_files=kept,
            properties=props,
            parameters={key: str(value)},
        )


def _folder_name(file: str) -> str:
    """Name of the folder that a data file lies in; it is unique in the table."""
    return file.rsplit("/", 2)[-2]


def _stats_schema(stats_columns: Sequence[str]) -> T.StructType:
    fields = [
        T.StructField(FILE_COLUMN, T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
    for c in stats_columns:
        fields += [
            T.StructField(f"min_{c}", T.LongType()),
            T.StructField(f"max_{c}", T.LongType()),
            T.StructField(f"n_null_{c}", T.LongType()),
        ]
    return T.StructType(fields)
