"""Loading raw deliveries into a stored warehouse, one after another.

A delivery changes only the rows it can change.  Its rows are stored with
ordinals that continue those of the deliveries before, and only new ids get a
key, so earlier keys stay.  A customer, product, order or address that arrives
late, or again, can change earlier rows: those that refer to it directly or
through another table.  They are found by their ids, computed anew and stored
in a part of their own, with a list of the rows that they replace.  The result
equals a warehouse built from all deliveries at once.

Published below the output folder: the raw rows of all deliveries (``raw``),
key maps that only grow (``keys``), the dimensions and facts (``warehouse``) and
the names of the deliveries (``delivery``).  Staging tables are not stored but
derived when asked for, see :func:`staged_deliveries`.
"""

from __future__ import annotations

import uuid
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.functions.columns import without_ord
from estrella.functions.values import required_key
from estrella.operators.joins import left_id_join
from estrella.operators.keys import number_by_order, number_rows, sorted_sequence_keys
from estrella.plans.erasure import DELIVERY, erased_lists, still_erased
from estrella.plans.facts import LOOKUPS, KeyedLookups, id_of
from estrella.plans.staging import STAGING_DRIVERS, staging_plans
from estrella.plans.warehouse import DIMENSIONS, FACTS, WAREHOUSE_TABLES, DimensionSpec, FactSpec, build_date_dimension, build_dimension
from estrella.sources.layers import (
    LOAD,
    REPLACED,
    AlreadyPublishedError,
    Tables,
    publish,
    published_tables,
    read_parts,
    read_published,
    run_concurrently,
    write_table,
)
from estrella.sources.tables import ORD

RAW, KEYS, WAREHOUSE = "raw", "keys", "warehouse"
MOST_PARTS = 16
"""Parts of a table after which it is written whole again, so that reading it
does not get slower with every delivery."""
DIMENSION_IDS = {STAGING_DRIVERS[d.source]: d for d in DIMENSIONS}
# A category row looks up its parent among the categories.
REFERENCES = LOOKUPS | {"product_category": (("parent_id", "product_category"),)}

LOOKED_UP = {lookup for found in REFERENCES.values() for _, lookup in found}
FACT_TABLES = {STAGING_DRIVERS[f.source] for f in FACTS}


def load_delivery(spark: SparkSession, out_dir: str, name: str, tables: dict[str, DataFrame]) -> None:
    """Add delivery ``name`` (raw tables with ``_ord``) to the warehouse in ``out_dir``.

    The delivery and the warehouse that includes it are published together.
    A delivery that is already loaded changes nothing, so a stopped load can
    simply be repeated.  If another load publishes first, this one starts again
    on top of it.
    """
    out = out_dir.rstrip("/")
    while True:
        version, published = published_tables(spark, out)
        if (DELIVERY, name) in published:
            return
        if not any(layer == DELIVERY for layer, _ in published):
            published = erased_lists(published)  # the first delivery starts a warehouse
        load = _Load(spark, out, version + 1, published)
        try:
            return publish(spark, out, load.run, load.add(name, tables), load.number)
        except AlreadyPublishedError:
            continue


def staged_deliveries(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A staging table over all deliveries loaded into ``out_dir``."""
    published = published_tables(spark, out_dir)[1]
    raw = {t: read_parts(spark, out_dir, published, RAW, t) for layer, t in published if layer == RAW}
    return without_ord(staging_plans(raw, spark)[name])


class _Load:
    """One delivery on top of the published tables."""

    def __init__(self, spark: SparkSession, out: str, number: int, published: Tables):
        self.spark, self.out, self.number = spark, out, number
        self.published, self.tables = published, dict(published)
        self.run = uuid.uuid4().hex[:12]
        self.affected, self.touched = cache(self._affected), cache(self._touched)

    def write(self, df: DataFrame, layer: str, name: str) -> str:
        path = f"runs/{self.run}/{layer}/{name}"
        write_table(df, f"{self.out}/{path}")
        return path

    def read(self, layer: str, name: str, tables: Tables | None = None) -> DataFrame | None:
        return read_parts(self.spark, self.out, self.tables if tables is None else tables, layer, name)

    def append(self, layer: str, names: list[str], paths: list[str]) -> None:
        for name, path in zip(names, paths):
            self.tables[layer, name] = (*self.tables.get((layer, name), ()), path)

    def add(self, name: str, delivery: dict[str, DataFrame]) -> Tables:
        """Write what the delivery adds and changes; returns all tables to publish."""
        delivery = still_erased(self.spark, self.out, self.published, delivery)
        names = list(delivery)
        earlier = run_concurrently([lambda t=t: self._stored_rows(t) for t in STAGING_DRIVERS.values()])
        self.earlier = dict(zip(STAGING_DRIVERS.values(), earlier))
        self.append(RAW, names, run_concurrently([lambda t=t: self._store(t, delivery[t]) for t in names]))
        self.fresh = {t: self.spark.read.parquet(f"{self.out}/{self.tables[RAW, t][-1]}") for t in names}
        self.raw = {t: self.read(RAW, t) for t in STAGING_DRIVERS.values() if (RAW, t) in self.tables}
        keyed = [t for t in names if t in DIMENSION_IDS or t in FACT_TABLES]
        self.append(KEYS, keyed, run_concurrently([lambda t=t: self._new_keys(t) for t in keyed]))
        for table in self.raw:  # a few jobs that the others share
            if table in LOOKED_UP:
                self.touched(table)
        self.bridge = self._bridge()
        jobs = [lambda d=d: self._dimension(d) for d in DIMENSIONS] + [lambda f=f: self._fact(f) for f in FACTS] + [self._dates]
        run_concurrently(jobs)
        self.tables[DELIVERY, name] = (f"runs/{self.run}",)
        return self.tables

    def _stored_rows(self, table: str) -> int:
        """Rows of earlier deliveries; their ordinals are 1 to this."""
        rows = self.read(RAW, table)
        return 0 if rows is None else rows.count()

    def _store(self, table: str, rows: DataFrame) -> str:
        rows = number_rows(rows, ORD, "__position")
        rows = rows.withColumn(ORD, F.col("__position") + F.lit(self.earlier[table])).drop("__position")
        if table in DIMENSION_IDS:
            rows = rows.withColumn(id_of(table), required_key(id_of(table), DIMENSION_IDS[table].source))
        return self.write(rows, RAW, table)

    def _new_keys(self, table: str) -> str:
        """Keys ``(id, key)`` of the ids that no delivery had before."""
        ident = id_of(table)
        new = self.fresh[table].where(F.col(ident).isNotNull()).groupBy(F.col(ident).alias("id")).agg(F.min(ORD).alias("__first"))
        known, last = self.read(KEYS, table, self.published), 0
        if known is not None:
            last = known.count()
            new = new.join(known, "id", "left_anti")
        return self.write(number_by_order(new, "__first", "key").select("id", (F.col("key") + F.lit(last)).alias("key")), KEYS, table)

    def _changes(self, table: str) -> bool:
        """Whether the delivery can add or change staged rows of ``table``."""
        lookups = [lookup for _, lookup in REFERENCES.get(table, ()) if lookup != table]
        return table in self.raw and (table in self.fresh or any(self._changes(lookup) for lookup in lookups))

    def _affected(self, table: str) -> DataFrame:
        """The rows of this delivery, and the earlier ones that refer to an id it touched.

        Only earlier rows are compared with the touched ids."""
        rows, last = self.raw[table], self.earlier[table]
        if not last:
            return rows
        earlier, hit, marks = rows.where(F.col(ORD) <= last), F.lit(False), []
        for fk, lookup in REFERENCES.get(table, ()):
            own = lookup == table
            ids = self.fresh[table].select(F.col(id_of(table)).alias("id")).distinct() if own and table in self.fresh else None
            ids = ids if own else self.touched(lookup)
            if ids is not None and fk in rows.columns:
                marks.append(f"__{fk}")
                earlier = left_id_join(earlier, ids.select(F.col("id").alias(marks[-1])), fk, marks[-1])
                hit = hit | F.col(marks[-1]).isNotNull()
        found = rows.where(F.col(ORD) > last)
        found = found.unionByName(earlier.where(hit).select(*rows.columns)) if marks else found
        return found.checkpoint() if table in FACT_TABLES else found

    def _touched(self, table: str) -> DataFrame | None:
        """Ids of ``table`` whose key, attributes or number of rows may be new."""
        if not self._changes(table):
            return None
        ids = self.affected(table).select(F.col(id_of(table)).alias("id")).where("id is not null").distinct()
        return ids.checkpoint() if any(self.earlier.values()) else ids  # a first delivery compares no rows

    def _stored_keys(self, table: str) -> DataFrame:
        return self.read(KEYS, table).select("id", "key")

    def _replace(self, name: str, rows: DataFrame, earlier: int) -> None:
        """Store ``rows`` as a part of table ``name``; they replace the earlier
        rows with the same ordinals."""
        path = self.write(rows.withColumn(LOAD, F.lit(self.number).cast("long")), WAREHOUSE, name)
        tables = {key: self.tables[key] for key in ((WAREHOUSE, name), (REPLACED, name)) if key in self.tables}
        tables[WAREHOUSE, name] = (*tables.get((WAREHOUSE, name), ()), path)
        if earlier and len(tables[WAREHOUSE, name]) > 1:
            written = self.spark.read.parquet(f"{self.out}/{path}")
            gone = self.write(written.where(F.col(ORD) <= earlier).select(ORD, LOAD).distinct(), REPLACED, name)
            tables[REPLACED, name] = (*tables.get((REPLACED, name), ()), gone)
        if len(tables[WAREHOUSE, name]) > MOST_PARTS:
            tables[WAREHOUSE, name] = (self.write(self.read(WAREHOUSE, name, tables), "whole", name),)
            tables[REPLACED, name] = ()
        self.tables |= tables

    def _dimension(self, spec: DimensionSpec) -> None:
        table = STAGING_DRIVERS[spec.source]
        ids = self.touched(table)
        if ids is None or table not in self.raw:
            return
        rows = self.raw[table]
        if self.earlier[table]:
            rows = rows.join(ids.withColumnRenamed("id", spec.id_col), spec.id_col, "left_semi").select(*rows.columns)
        staged = staging_plans(self.raw | {table: rows}, self.spark)[spec.source]
        keys = self._stored_keys(table).toDF(spec.id_col, spec.key_col)
        self._replace(spec.name, build_dimension(staged, spec, keys), self.earlier[table])

    def _fact(self, spec: FactSpec) -> None:
        table = STAGING_DRIVERS[spec.source]
        if not self._changes(table):
            return
        lookups = KeyedLookups(self.raw, self._stored_keys, self.bridge if spec.via_bridge else None)
        self._replace(spec.name, lookups.fact(self.affected(table), table, spec.key_col, spec.payload), self.earlier[table])

    def _bridge(self) -> DataFrame | None:
        """The order bridge for the rows to write, which several facts share."""
        tables = [t for t in (STAGING_DRIVERS[f.source] for f in FACTS if f.via_bridge) if self._changes(t)]
        if not tables or "sales_order" not in self.raw:
            return None
        orders = self.raw["sales_order"]
        if all(self.earlier[t] for t in tables):  # the orders of these rows are enough
            ids = reduce(DataFrame.union, [self.affected(t).select("order_id") for t in tables]).distinct()
            orders = orders.join(ids, "order_id", "left_semi").select(*orders.columns)
        return KeyedLookups(self.raw | {"sales_order": orders}, self._stored_keys).bridge().checkpoint()

    def _dates(self) -> None:
        """The date dimension, numbered anew: a row per calendar day."""
        days = build_date_dimension(self.fresh["sales_order"]) if "sales_order" in self.fresh else None
        if days is None:
            return
        known = self.read(WAREHOUSE, "dim_date", self.published)
        days = days if known is None else known.select("date").union(days.select("date"))
        self.tables[WAREHOUSE, "dim_date"] = (self.write(sorted_sequence_keys(days, "date", "date_key"), WAREHOUSE, "dim_date"),)


def write_changes(spark: SparkSession, out_dir: str, before: Tables, after: Tables, feed_dir: str) -> dict[str, tuple[int, int]]:
    """Write the rows that each warehouse table gained and lost between two
    published versions to ``<feed_dir>/<table>/added`` and ``.../removed``.

    Taking the removed rows from a copy of the earlier table and putting in the
    added ones gives the later table; equal rows count as often as they occur.
    Only the parts written since are read, and the rows that they replace.
    Returns the numbers of added and removed rows."""
    out = out_dir.rstrip("/")

    def changes(name: str) -> tuple[int, int]:
        one, two = (tables.get((WAREHOUSE, name), ()) for tables in (before, after))
        if two[: len(one)] == one and len(one):  # parts were only added
            new = {(WAREHOUSE, name): two[len(one) :]}
            added = read_parts(spark, out, new, WAREHOUSE, name) if len(two) > len(one) else None
            removed = read_parts(spark, out, before, WAREHOUSE, name)
            lists = after.get((REPLACED, name), ())[len(before.get((REPLACED, name), ())) :]
            if added is not None and lists:
                gone = spark.read.parquet(*[f"{out}/{p}" for p in lists]).select(ORD).distinct()
                removed = removed.join(gone, ORD, "left_semi")
            else:
                removed = removed.limit(0)
            added = removed.limit(0) if added is None else added
        else:
            added, removed = (read_parts(spark, out, tables, WAREHOUSE, name) for tables in (after, before))
        if added is None:
            return 0, 0
        added = added.drop(ORD, LOAD)
        removed = added.limit(0) if removed is None else removed.select(*added.columns)
        return tuple(
            write_table(rows, f"{feed_dir.rstrip('/')}/{name}/{kind}")
            for kind, rows in (("added", added.exceptAll(removed)), ("removed", removed.exceptAll(added)))
        )

    return dict(zip(WAREHOUSE_TABLES, run_concurrently([lambda n=n: changes(n) for n in WAREHOUSE_TABLES])))
