"""What each stored table is computed from, and the runs that bring tables up to date.

Tables name the states of their inputs. A run compares them with the inputs as
they are now and writes only those tables that have changed inputs; a full
refresh writes all of them, from the extracts on. The tables of one step do not
depend on each other and are written at the same time. Everything a run writes
becomes visible at once, and its loads are recorded whether it succeeds or not.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from goldmart.functions.tsql import fold
from goldmart.plans import analytics, gold, reports, silver
from goldmart.sources.delimited import read_extract
from goldmart.sources.extracts import SOURCE_TABLES, source_path, typed
from goldmart.sources.storage import MOST_FOLDERS, LoadRecord, Run, StoredTable

if TYPE_CHECKING:
    from goldmart.warehouse import Warehouse

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
REJECTED = "rejected"  # layer holding the text of source lines that did not fit their declared types
SALES = "crm_sales_details"
GOLD_TABLES = ("dim_customers", "dim_product", "fact_sales")
REPORT_TABLES = ("report", "product_report")
FLAT_SALES, SALES_CUBE, SALES_MONTHS = "flat_sales", "sales_cube", "sales_months"

#: Clean tables behind each dimension, and star tables behind each table over the star.
DIMENSIONS = {
    "dim_customers": ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"),
    "dim_product": ("crm_prd_info", "erp_px_cat_g1v2"),
}
OVER_STAR = {
    "report": ("fact_sales", "dim_customers"),
    "product_report": ("fact_sales", "dim_product"),
    FLAT_SALES: GOLD_TABLES,
    SALES_CUBE: GOLD_TABLES,
    SALES_MONTHS: ("fact_sales",),
}
#: Columns of a dimension that the fact carries or joins on: while they stay the same, so does the fact.
FACT_KEYS = {
    "dim_customers": lambda: [F.col("customer_id"), F.col("customer_key")],
    "dim_product": lambda: [fold("product_number"), F.col("product_key")],
}

#: Loads one source table into the raw layer of a run and fills in its record.
Loader = Callable[[Run, LoadRecord], None]


def order_folders(spark: SparkSession) -> int:
    """In how many folders a new table of orders is stored: one for each core, up to a limit."""
    return min(spark.sparkContext.defaultParallelism, MOST_FOLDERS)


def order_folder(order_number: str, folders: int) -> Column:
    """Number of the folder that holds all lines of an order; spellings that compare equal share it."""
    return F.pmod(F.xxhash64(fold(order_number)), F.lit(folders))


def load_extract(source_dir: str, states: dict[str, str]) -> Loader:
    """Loads Parquet extracts unchanged, leaving out rows that do not fit the declared types."""

    def load(run: Run, record: LoadRecord) -> None:
        name = record.table_name
        obs = Observation(f"read_{name}_{uuid.uuid4().hex[:6]}")
        source = run.spark.read.parquet(source_path(source_dir, name))
        checked = typed(source, name).observe(obs, F.count(F.lit(1)).alias("read"), F.count_if("_misfit").alias("rejected"))
        run.write(BRONZE, name, checked.where("not _misfit").drop("_misfit"), {"source": states[name]}, states[name])
        record.rows_read, record.rows_rejected = int(obs.get["read"]), int(obs.get["rejected"])

    return load


def load_text(paths: dict[str, str], **csv_options: str) -> Loader:
    """Loads delimited text (``paths``: table name to file or folder), fields by position and the header skipped.

    Lines that do not fit are kept aside with their text in table ``<name>`` of the ``rejected`` layer.
    """

    def load(run: Run, record: LoadRecord) -> None:
        loaded = read_extract(run.spark, paths[record.table_name], record.table_name, **csv_options)
        rows = run.write(BRONZE, record.table_name, loaded.rows).rows
        record.rows_rejected = run.write(REJECTED, record.table_name, loaded.rejected).rows
        record.rows_read = rows + record.rows_rejected

    return load


class Update:
    """One run over a warehouse. Tables of the ``fresh`` layers are written even when their inputs are unchanged.

    Up to ``at_once`` tables that do not depend on each other are written at the same time.
    """

    def __init__(self, warehouse: "Warehouse", job: str, fresh: Iterable[str] = (), load: Loader | None = None, at_once: int = 6):
        self.warehouse, self.fresh = warehouse, frozenset(fresh)
        self.run = warehouse.store.begin(job)
        self.load, self.at_once = load, at_once
        self.checked: set[str] = set()

    def raw_state(self, name: str) -> str:
        if self.load or not self.warehouse.source_dir:
            return self.run.table(BRONZE, name).state
        return self.warehouse.source_states[name]

    def inputs(self, layer: str, name: str) -> dict[str, str]:
        """States of what ``name`` is computed from, as they are now."""
        if layer == BRONZE:
            return {"source": self.warehouse.source_states[name]}
        as_of = {"as_of": self.warehouse.as_of.isoformat()}
        if layer == SILVER:
            return {"raw": self.raw_state(name)} | (as_of if name == "erp_cust_az12" else {})
        if name in DIMENSIONS:
            return {n: self.run.table(SILVER, n).state for n in DIMENSIONS[name]}
        if name == "fact_sales":
            return {SALES: self.run.table(SILVER, SALES).state} | {n: self.run.table(GOLD, n).digest for n in DIMENSIONS}
        return {n: self.run.table(GOLD, n).state for n in OVER_STAR[name]} | (as_of if name in REPORT_TABLES else {})

    def rows(self, layer: str, name: str) -> DataFrame:
        """``name`` computed from its inputs."""
        as_of = self.warehouse.as_of
        if layer == SILVER:
            raw = self.run.read(BRONZE, name) if self.load else self.warehouse.raw(name)
            return silver.erp_cust_az12(raw, as_of) if name == "erp_cust_az12" else getattr(silver, name)(raw)
        if name in DIMENSIONS:
            return getattr(gold, name)(*(self.run.read(SILVER, n) for n in DIMENSIONS[name]))
        fact, products, customers = (lambda n=n: self.run.read(GOLD, n) for n in ("fact_sales", "dim_product", "dim_customers"))
        return {
            "fact_sales": lambda: gold.fact_sales(self.run.read(SILVER, SALES), products(), customers()),
            "report": lambda: reports.customer_report(fact(), customers(), as_of),
            "product_report": lambda: reports.product_report(fact(), products(), as_of),
            FLAT_SALES: lambda: gold.flat_sales(fact(), products(), customers()),
            SALES_CUBE: lambda: gold.sales_cube(fact(), products(), customers()),
            SALES_MONTHS: lambda: analytics.sales_months(fact()),
        }[name]()

    def write(self, layer: str, name: str) -> StoredTable:
        order = {(SILVER, SALES): "sls_ord_num", (GOLD, "fact_sales"): "order_number"}.get((layer, name))
        folders = order_folders(self.run.spark) if order else 0
        folder = order_folder(order, folders) if order else None
        digest = FACT_KEYS[name]() if layer == GOLD and name in FACT_KEYS else None
        grouped = self.run.table(GOLD, "fact_sales").rows if layer == GOLD and name in OVER_STAR and name != FLAT_SALES else 0
        return self.run.write(
            layer, name, self.rows(layer, name), self.inputs(layer, name), folder=folder, folders=folders, digest=digest, grouped=grouped
        )

    def _record(self, layer: str, name: str) -> LoadRecord:
        record = LoadRecord(layer, name)
        try:
            if layer == BRONZE:
                self.load(self.run, record)
            else:
                self.write(layer, name)
            record.rows_loaded = self.run.table(layer, name).rows
        except Exception as error:  # the log keeps the message; the run is then given up
            record.error = f"{type(error).__name__}: {error}"
        record.finished_at = _dt.datetime.now()
        return record

    def step(self, layer: str, names: Iterable[str]) -> None:
        """Write those of ``names`` whose inputs have changed; their inputs must be up to date."""

        def is_stale(name: str) -> bool:
            table = self.run.table(layer, name)
            return layer in self.fresh or table is None or table.inputs != self.inputs(layer, name)

        stale = [n for n in names if f"{layer}.{n}" not in self.checked and is_stale(n)]
        self.checked |= {f"{layer}.{n}" for n in names}
        if stale:
            with ThreadPoolExecutor(self.at_once) as pool:
                self.run.loads += (records := list(pool.map(lambda n: self._record(layer, n), stale)))
            if failed := [r for r in records if r.error]:
                self.run.fail()
                raise RuntimeError("; ".join(f"{r.layer}.{r.table_name}: {r.error}" for r in failed))

    def bring(self, layer: str, names: Iterable[str]) -> "Update":
        """Bring ``names`` of ``layer`` up to date, and before them what they are computed from."""
        names = set(names)
        if layer == GOLD:
            star = names & set(GOLD_TABLES) | {n for name in names & set(OVER_STAR) for n in OVER_STAR[name]}
            dimensions = set(DIMENSIONS) if "fact_sales" in star else star
            clean = {n for d in dimensions for n in DIMENSIONS[d]} | ({SALES} if "fact_sales" in star else set())
            self.step(SILVER, sorted(clean))
            self.step(GOLD, sorted(dimensions))
            self.step(GOLD, sorted(star - dimensions))
            names -= star
        self.step(layer, sorted(names))
        return self

    def commit(self) -> "Update":
        if self.run.written:
            self.run.commit()
        return self

    def counts(self, *layers: str) -> list[tuple[str, str, int]]:
        """(layer, table, rows) of everything written in ``layers``."""
        return [(r.layer, r.table_name, r.rows_loaded) for r in self.run.loads if r.layer in layers]


AUDIT_SCHEMA = (
    "layer string, table_name string, rows_loaded bigint, started_at timestamp, finished_at timestamp, "
    "duration_seconds double, error string"
)


def audited_load(spark: SparkSession, warehouse: "Warehouse") -> DataFrame:
    """One row per table of a raw and clean load; a failed load is told by its error and zero rows.

    Tables are loaded one after another, so each one's time is its own.
    """
    update = warehouse.loading("load_audit", (BRONZE, SILVER), at_once=1)
    try:
        update.bring(BRONZE, SOURCE_TABLES).bring(SILVER, SOURCE_TABLES).commit()
    except RuntimeError:
        if not any(r.error for r in update.run.loads):
            raise
    records = {(r.layer, r.table_name): r for r in update.run.loads}
    now = _dt.datetime.now()
    rows = []
    for layer in (BRONZE, SILVER):
        for name in SOURCE_TABLES:
            r = records.get((layer, name)) or LoadRecord(layer, name, started_at=now, finished_at=now, error="raw layer not loaded")
            rows.append((layer, name, 0 if r.error else r.rows_loaded, r.started_at, r.finished_at, r.duration_seconds, r.error))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)
