"""One warehouse: raw, clean and gold tables that follow the extracts they come from.

A warehouse over a folder of Parquet extracts notices when a file changes. One
without a folder takes its own raw layer as the source, for example after a
load from text files. Either way a query over a stored table first brings that
table up to date: only what depends on a changed input is written anew.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from goldmart.plans import refresh
from goldmart.plans.refresh import BRONZE, GOLD, GOLD_TABLES, REPORT_TABLES, SILVER, Loader, Update
from goldmart.sources.extracts import SOURCE_TABLES, read_source, source_states
from goldmart.sources.storage import LayerStore, checkpoint_root


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Folder of the stored layers of the warehouse fed by ``source_dir``.

    It lies in the shared checkpoint folder of the session and is the same for
    every run over the same source folder, so a restarted job finds the
    layers and stream progress of the previous run.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/goldmart-warehouse/{tag}"


class Warehouse:
    """The layers under ``root`` (by default the one that belongs to ``source_dir``).

    ``as_of`` is the reporting date. Without one, stored tables of any date
    will do, and today counts where there are none.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, as_of: _dt.date | None = None, root: str | None = None):
        if not (source_dir or root):
            raise ValueError("a warehouse needs a folder of extracts, a root, or both")
        self.spark, self.source_dir, self.date = spark, source_dir and source_dir.rstrip("/"), as_of
        self.store = LayerStore(spark, root or warehouse_root(spark, source_dir))

    def dated(self, as_of: _dt.date | None) -> "Warehouse":
        """This warehouse for a reporting date, today by default."""
        return Warehouse(self.spark, self.source_dir, as_of or self.date or _dt.date.today(), self.store.root)

    @cached_property
    def as_of(self) -> _dt.date:
        stored = self.store.tables().get(f"{SILVER}.erp_cust_az12")
        known = stored and stored.inputs.get("as_of")
        return self.date or (_dt.date.fromisoformat(known) if known else _dt.date.today())

    @cached_property
    def source_states(self) -> dict[str, str]:
        return source_states(self.spark, self.source_dir)

    def raw(self, name: str) -> DataFrame:
        """One source table in its declared schema."""
        return read_source(self.spark, self.source_dir, name) if self.source_dir else self.store.read(BRONZE, name)

    def raw_all(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in SOURCE_TABLES}

    def table(self, layer: str, name: str) -> DataFrame:
        """A stored clean or gold table, brought up to date."""
        return Update(self, "build").bring(layer, [name]).commit().run.read(layer, name)

    def clean(self, name: str) -> DataFrame:
        return self.table(SILVER, name)

    def clean_all(self) -> dict[str, DataFrame]:
        update = Update(self, "build").bring(SILVER, SOURCE_TABLES).commit()
        return {name: update.run.read(SILVER, name) for name in SOURCE_TABLES}

    def gold(self, name: str) -> DataFrame:
        return self.table(GOLD, name)

    def star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Sales fact, product and customer dimension of one state of the warehouse."""
        run = Update(self, "build").bring(GOLD, GOLD_TABLES).commit().run
        return run.read(GOLD, "fact_sales"), run.read(GOLD, "dim_product"), run.read(GOLD, "dim_customers")

    def correct(self, name: str, df: DataFrame) -> None:
        """Store ``df`` as clean table ``name`` in place of what its rule gives; later layers follow it.

        It stays until the extract changes or the clean layer is refreshed.
        """
        update = Update(self, "correction")
        folders = refresh.order_folders(self.spark) if name == refresh.SALES else 0
        folder = refresh.order_folder("sls_ord_num", folders) if folders else None
        run = update.run
        run.write(SILVER, name, df, update.inputs(SILVER, name), run.run_id, folder, folders)
        run.commit()

    def loading(self, job: str, layers: tuple[str, ...], load: Loader | None = None, at_once: int = 6) -> Update:
        """A run that writes all tables of ``layers`` anew, the raw ones by ``load`` (by default from the extracts)."""
        return Update(self, job, layers, load or refresh.load_extract(self.source_dir, self.source_states), at_once)

    def refresh(self, load: Loader | None = None) -> Update:
        """Replace all three layers, both reports included."""
        update = self.loading("refresh", (BRONZE, SILVER, GOLD), load)
        return update.bring(BRONZE, SOURCE_TABLES).bring(SILVER, SOURCE_TABLES).bring(GOLD, GOLD_TABLES + REPORT_TABLES).commit()

    def refreshed(self) -> LayerStore:
        """The stored layers, raw tables included, each brought up to date."""
        update = Update(self, "build", load=refresh.load_extract(self.source_dir, self.source_states) if self.source_dir else None)
        if self.source_dir:
            update.bring(BRONZE, SOURCE_TABLES)
        update.bring(SILVER, SOURCE_TABLES).bring(GOLD, GOLD_TABLES + REPORT_TABLES).commit()
        return self.store

    def register_views(self) -> list[str]:
        """Temporary views ``gold_fact_sales``, ``gold_dim_product`` and ``gold_dim_customers`` of the star schema."""
        names = ["gold_fact_sales", "gold_dim_product", "gold_dim_customers"]
        for name, df in zip(names, self.star()):
            df.createOrReplaceTempView(name)
        return names
