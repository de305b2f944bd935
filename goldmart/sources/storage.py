"""Where the warehouse keeps its layers, and how its tables are replaced safely.

A run writes tables of one or more layers under fresh folders,
``<root>/<layer>/run=<id>/<table>``, and then commits: it creates the next
numbered file of ``<root>/log``, which names the folders of all current tables.
Readers go by the newest file, so they see all tables of a run or none, and a
run stopped midway leaves folders that nobody reads.

Creating a file that must not exist yet is the one step on which writers meet.
A writer that comes second reads the newer log file, puts its own tables into
that and tries the next number, so nobody's tables get lost. A run that updates
a table it has read stops instead when another run has replaced that table
meanwhile.

Each log file is also the audit record of its run: which tables it loaded, when,
how many rows, and what stopped it. Failed runs add one too and change nothing.
Rows and NULLs are counted while a table is written, so the warehouse's
inventory needs no scan.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import tempfile
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from goldmart.sources.files import count_entries, create_text, entries, read_text

FOLDER = "folder"
#: Each task that writes a table in folders keeps a file open in every one of them.
MOST_FOLDERS = 16

#: Tasks put rows into folders as they come, where Spark would first sort all rows of a task by folder.
UNSORTED_FOLDERS = {"spark.sql.maxConcurrentOutputFileWriters": str(MOST_FOLDERS)}
#: Large tables are joined through a hash table of the other side's partition, where that is small; Spark would sort both.
UNSORTED_JOINS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
#: Order lines take few bytes in files but many in the hash tables of a grouping, so each task gets fewer of them.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
#: Most rows of a grouped table that one task should find in a shuffle.
GROUPED_ROWS = 500_000
_writing, _writers = threading.Lock(), {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as named by ``spark.checkpoint.dir``.

    Reliable checkpoints and scratch tables of the library go there, never to
    a machine-local folder. A cluster session must name it. Only a session in
    local mode, where every task runs on this machine, gets a fresh folder of
    its own when none is named.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        configured = tempfile.mkdtemp(prefix="goldmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Meanwhile, the session has these settings; its own return when the last job that needs them is done."""
    session = id(spark._jsparkSession)
    with _writing:
        for name, value in values.items():
            count, own = _writers.get((session, name), (0, spark.conf.get(name, None)))
            _writers[session, name] = count + 1, own
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _writing:
            for name in values:
                count, own = _writers.pop((session, name))
                if count > 1:
                    _writers[session, name] = count - 1, own
                elif own is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, own)


def small_tasks(spark: SparkSession, rows: int) -> dict[str, str]:
    """Settings under which tasks that group a table of ``rows`` rows stay small, however large it grows.

    Spark merges small partitions of a shuffle but never splits large ones, so it starts with enough of them.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // GROUPED_ROWS))
    return SMALL_TASKS | {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)}


def new_run_id() -> str:
    """Sortable, unique id of one run: nanosecond clock then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/goldmart-{purpose}/{new_run_id()}"


class Overtaken(RuntimeError):
    """Another run has replaced a table that this one was updating."""


@dataclass(frozen=True)
class StoredTable:
    """One table as its run left it.

    ``inputs`` say what it was computed from and ``state`` stands for its
    contents: tables computed from it name that state among their inputs.
    ``columns`` are ``(name, type, NULLs)``. A table may lie in several
    ``paths``: those of a table written in folders are keyed by their number,
    and ``folders`` says how many numbers there are. ``digest`` stands for the
    columns that other tables carry on.
    """

    paths: dict[str, str]
    rows: int
    columns: list[list]
    inputs: dict[str, str] = field(default_factory=dict)
    state: str = ""
    folders: int = 0
    digest: str = ""


@dataclass
class LoadRecord:
    """Outcome of loading one table of one layer."""

    layer: str
    table_name: str
    rows_loaded: int = 0
    rows_read: int = 0
    rows_rejected: int = 0
    started_at: _dt.datetime = field(default_factory=_dt.datetime.now)
    finished_at: _dt.datetime | None = None
    error: str | None = None

    @property
    def duration_seconds(self) -> float:
        return max(0.0, ((self.finished_at or self.started_at) - self.started_at).total_seconds())


# A log file, one JSON line.
LOG_SCHEMA = (
    "version bigint, run_id string, job string, succeeded boolean, started_at timestamp, finished_at timestamp, "
    "loads array<struct<layer: string, table_name: string, rows_loaded: bigint, rows_read: bigint, rows_rejected: bigint, "
    "started_at: timestamp, finished_at: timestamp, error: string>>, tables map<string, struct<rows: bigint>>"
)


def state_of(inputs: dict[str, str]) -> str:
    return hashlib.sha1(json.dumps(inputs, sort_keys=True).encode()).hexdigest()[:16]


class Run:
    """Tables written together; they become visible together."""

    def __init__(self, store: "LayerStore", job: str):
        self.store, self.spark, self.job, self.run_id = store, store.spark, job, new_run_id()
        self.before = store.tables()
        self.written: dict[str, StoredTable] = {}
        self.updated: set[str] = set()
        self.forgotten: set[str] = set()  # tables that the warehouse no longer has after this run
        self.loads: list[LoadRecord] = []
        self.started_at = _dt.datetime.now()

    def table(self, layer: str, name: str) -> StoredTable | None:
        """The table as this run wrote it, or else as it was when the run began."""
        key = f"{layer}.{name}"
        return self.written.get(key, self.before.get(key))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.store.read_table(self.table(layer, name))

    def write(
        self, layer: str, name: str, df: DataFrame, inputs: dict[str, str] | None = None, state: str | None = None,
        folder: Column | None = None, folders: int = 0, digest: list[Column] | None = None, grouped: int = 0,
    ) -> StoredTable:
        """Write ``df`` as table ``name`` of ``layer``.

        Its rows and NULLs are counted on the way. With ``folder``, a number
        from 0 to ``folders`` - 1, rows go to folders of their own, which
        :meth:`update` can replace one by one. They are neither shuffled nor
        sorted for it: every task adds a file to each folder. ``grouped`` is
        the number of rows of the table that ``df`` groups, if it groups one.
        """
        # Counting values takes half the time of counting NULLs.
        counts = [F.count(F.lit(1)).alias("rows"), *(F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns))]
        if digest:
            counts.append(F.bit_xor(F.xxhash64(*digest)).alias("digest"))
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        path = f"{self.store.root}/{layer}/run={self.run_id}/{name}"
        rows, to_files = df.observe(obs, *counts), {"mode": "overwrite", "compression": "zstd"}
        if folder is None:
            with settings(self.spark, UNSORTED_JOINS | (small_tasks(self.spark, grouped) if grouped else {})):
                rows.write.parquet(path, **to_files)
            paths = {"": path}
        else:
            with settings(self.spark, UNSORTED_JOINS | UNSORTED_FOLDERS):
                rows.withColumn(FOLDER, folder.cast("int")).write.partitionBy(FOLDER).parquet(path, **to_files)
            numbers = [x.partition("=")[2] for x in entries(self.spark, path) if x.startswith(f"{FOLDER}=")]
            paths = {n: f"{path}/{FOLDER}={n}" for n in numbers}
        found, inputs = obs.get, inputs or {}
        count = int(found.get("rows") or 0)
        columns = [[c, kind, count - int(found.get(f"n{i}") or 0)] for i, (c, kind) in enumerate(df.dtypes)]
        state = state or (state_of(inputs) if inputs else self.run_id)
        table = StoredTable(paths, count, columns, inputs, state, folders, str(found.get("digest") or ""))
        self.written[f"{layer}.{name}"] = table
        return table

    def update(
        self, layer: str, name: str, df: DataFrame, touched: list[int] | None, folder: Column | None, inputs: dict[str, str], state: str | None = None,
        grouped: int = 0,
    ) -> StoredTable:
        """Replace the ``touched`` folders of a table (all rows, when it has none) by the rows of ``df``.

        The run then only commits while the table is still the one it has read.
        """
        key = f"{layer}.{name}"
        old = self.before[key]
        self.updated.add(key)
        new = self.write(layer, name, df, inputs, state, folder, old.folders, grouped=grouped)
        if folder is None:
            return new
        gone = {n: p for n, p in old.paths.items() if int(n) in touched}
        kept = {n: p for n, p in old.paths.items() if n not in gone}
        left = self._counts(gone, old)
        columns = [[c, kind, nulls + before - less] for (c, kind, nulls), (*_, before), less in zip(new.columns, old.columns, left[1:])]
        table = StoredTable(kept | new.paths, new.rows + old.rows - left[0], columns, inputs, new.state, old.folders)
        self.written[key] = table
        return table

    def _counts(self, paths: dict[str, str], table: StoredTable) -> list[int]:
        """Rows, and NULLs of each column, in some folders of ``table``."""
        if not paths:
            return [0] * (len(table.columns) + 1)
        nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c, *_ in table.columns]
        return list(self.spark.read.parquet(*paths.values()).agg(F.count(F.lit(1)), *nulls).first())

    def overtaken(self, now: dict[str, StoredTable]) -> bool:
        return any(now.get(key) != self.before.get(key) for key in self.updated)

    def commit(self) -> None:
        """Make what the run wrote visible, and record its loads."""
        self._log(True)

    def fail(self) -> None:
        """Record the loads of a run that is given up; the stored tables stay as they are."""
        self._log(False)

    def _after(self, tables: dict[str, StoredTable]) -> dict[str, StoredTable]:
        return {key: t for key, t in tables.items() if key not in self.forgotten} | self.written

    def _log(self, succeeded: bool) -> None:
        while True:
            version, tables = self.store.newest()
            if succeeded and self.overtaken(tables):
                raise Overtaken(f"replaced by another run: {', '.join(sorted(self.updated))}")
            record = {
                "version": version + 1, "run_id": self.run_id, "job": self.job, "succeeded": succeeded,
                "started_at": self.started_at.astimezone().isoformat(), "finished_at": _dt.datetime.now().astimezone().isoformat(),
                "loads": [_plain(r) for r in self.loads],
                "tables": {key: asdict(t) for key, t in (self._after(tables) if succeeded else tables).items()},
            }
            if create_text(self.spark, self.store.log_file(version + 1), json.dumps(record)):
                return


def _plain(record: LoadRecord) -> dict:
    return {k: v.astimezone().isoformat() if isinstance(v, _dt.datetime) else v for k, v in asdict(record).items()}


class LayerStore:
    """The layers of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    def log_file(self, version: int) -> str:
        return f"{self.log}/{version:012d}.json"

    def newest(self) -> tuple[int, dict[str, StoredTable]]:
        """Number of the newest log file, and the current tables."""
        newest = count_entries(self.spark, self.log)
        tables = json.loads(read_text(self.spark, self.log_file(newest)))["tables"] if newest else {}
        return newest, {key: StoredTable(**t) for key, t in tables.items()}

    def tables(self) -> dict[str, StoredTable]:
        """Current tables by ``<layer>.<name>``."""
        return self.newest()[1]

    def table(self, layer: str, name: str) -> StoredTable:
        found = self.tables().get(f"{layer}.{name}")
        if found is None:
            raise FileNotFoundError(f"no committed table {layer}.{name} under {self.root}")
        return found

    def table_names(self, layer: str) -> list[str]:
        return sorted(key.partition(".")[2] for key in self.tables() if key.startswith(f"{layer}."))

    def read_table(self, table: StoredTable, folders: list[int] | None = None) -> DataFrame:
        """Rows of ``table``, or of some of its folders only."""
        paths = [p for n, p in table.paths.items() if folders is None or int(n) in folders]
        schema = ", ".join(f"`{c}` {kind}" for c, kind, _ in table.columns)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.read_table(self.table(layer, name))

    def superseded(self) -> list[str]:
        """Folders of runs older than those of all current tables, which nobody needs any more."""
        current = [path.partition("/run=")[2].partition("/")[0] for t in self.tables().values() for path in t.paths.values()]
        folders = [f"{self.root}/{layer}/{run}" for layer in entries(self.spark, self.root) for run in entries(self.spark, f"{self.root}/{layer}")]
        return sorted(f for f in folders if "/run=" in f and f.partition("/run=")[2] < min(current))

    def begin(self, job: str = "write") -> Run:
        return Run(self, job)

    def replace(self, layer: str, name: str, df: DataFrame, inputs: dict[str, str] | None = None) -> StoredTable:
        """Replace one table; all others stay, those that other writers commit meanwhile included."""
        run = self.begin()
        table = run.write(layer, name, df, inputs)
        run.commit()
        return table

    def register_views(self, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> list[str]:
        """Expose every committed table as a temporary view ``<layer>_<table>`` for ad-hoc SQL."""
        names = []
        for key, table in self.tables().items():
            if key.partition(".")[0] in layers:
                names.append(key.replace(".", "_"))
                self.read_table(table).createOrReplaceTempView(names[-1])
        return names
