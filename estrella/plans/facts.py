"""Facts and the order bridge straight from the raw tables.

A fact has one row for every staged row: a lookup id that occurs k times repeats
the rows that refer to it k times.  To know how often a row is repeated it is
enough to count the ids of its lookups, so no wide staging table is built here.
The same small tables also carry the dimension keys.

The order bridge holds, per order id, the keys of the last version of the order
and the number of staged rows of all its versions.  Order lines, payments and
shipments join it once for both.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrella.functions.columns import existing
from estrella.operators.joins import left_id_join
from estrella.operators.keys import first_appearance_keys, number_by_order
from estrella.sources.tables import ORD, RAW_SCHEMAS, require

ROWS = "__rows"
"""Staged rows that a raw row, or all rows of an id, turn into."""

# The lookups that can repeat the rows of a table: id column and looked-up table.
LOOKUPS: dict[str, tuple[tuple[str, str], ...]] = {
    "address": (("province_id", "province"),),
    "retail_store": (("address_id", "address"),),
    "product": (("category_id", "product_category"),),
    "sales_order": (
        ("customer_id", "shopper"), ("channel_id", "sales_channel"), ("store_id", "retail_store"),
        ("billing_address_id", "address"), ("shipping_address_id", "address"),
    ),
    "sales_order_item": (("order_id", "sales_order"), ("product_id", "product")),
    "payment": (("order_id", "sales_order"),),
    "shipment": (("order_id", "sales_order"),),
    "web_session": (("customer_id", "shopper"),),
    "nps_response": (("channel_id", "sales_channel"), ("customer_id", "shopper")),
}

# Dimension key that the rows of a looked-up table have.
KEYS = {"shopper": "customer_key", "sales_channel": "channel_key", "retail_store": "store_key", "product": "product_key"}
ORDER_KEYS = ("customer_key", "channel_key", "store_key")


def id_of(table: str) -> str:
    """The id column of a raw table, its first."""
    return RAW_SCHEMAS[table].split()[0]


def repeated(df: DataFrame) -> DataFrame:
    """Every row as often as ``ROWS`` says."""
    return df.withColumn(ROWS, F.explode(F.array_repeat(F.lit(0), F.col(ROWS).cast("int")))).drop(ROWS)


class KeyedLookups:
    """Per raw table, its ids with their dimension key and number of staged rows.

    ``stored_keys`` gives the key map ``(id, key)`` of a table where keys were
    given earlier; otherwise ids are numbered by first appearance.  ``bridge`` is
    the order bridge if it is already there."""

    def __init__(
        self,
        raw: dict[str, DataFrame],
        stored_keys: Callable[[str], DataFrame] | None = None,
        bridge: DataFrame | None = None,
    ):
        self.raw, self.stored_keys = raw, stored_keys
        self.rows = cache(self._rows)
        self.keyed = cache(self._keyed)
        self.bridge = cache(self._bridge if bridge is None else lambda: bridge)

    def _counted(self, table: str) -> DataFrame:
        """The ids of ``table`` with ``ROWS`` and the ordinal of their first row."""
        df, ident = require(self.raw, table, "a fact"), id_of(table)
        if table == "product_category":  # looks up its parents among the same rows
            own = df.groupBy(ident).agg(F.count("*").alias(ROWS)).where(F.col(ROWS) > 1)
            df = self._times(df.select(ident, "parent_id", ORD).withColumn(ROWS, F.lit(1)), "parent_id", own)
        else:
            df = self.with_lookups(df, table, keys=False)
        return df.where(F.col(ident).isNotNull()).groupBy(ident).agg(F.min(ORD).alias("__first"), F.sum(ROWS).alias(ROWS))

    def _rows(self, table: str) -> DataFrame:
        """``(id, ROWS)`` of the ids with more than one staged row."""
        return self._counted(table).where(F.col(ROWS) > 1).drop("__first")

    def keys(self, table: str, key: str) -> DataFrame:
        if self.stored_keys is not None:
            return self.stored_keys(table).toDF(id_of(table), key)
        return first_appearance_keys(require(self.raw, table, "a fact"), id_of(table), key)

    def _keyed(self, table: str) -> DataFrame:
        """``(id, dimension key, ROWS)`` of all ids."""
        ident = id_of(table)
        if self.stored_keys is None:
            return number_by_order(self._counted(table), "__first", KEYS[table]).select(ident, KEYS[table], ROWS)
        return self.keys(table, KEYS[table]).join(self.rows(table), ident, "left").fillna(1, ROWS)

    @staticmethod
    def _times(df: DataFrame, fk: str, lookup: DataFrame) -> DataFrame:
        """``df`` with the columns of ``lookup``, whose first is the id, and ``ROWS`` multiplied."""
        lookup = lookup.withColumnsRenamed({lookup.columns[0]: "__id", ROWS: "__more"})
        out = left_id_join(df, lookup, fk, "__id")
        return out.withColumn(ROWS, F.col(ROWS) * F.coalesce("__more", F.lit(1))).drop("__id", "__more")

    def with_lookups(self, df: DataFrame, table: str, keys: bool = True) -> DataFrame:
        """Add ``ROWS`` and, with ``keys``, the dimension keys of the rows of ``table``."""
        df = df.withColumn(ROWS, F.lit(1).cast("long"))
        for fk, lookup in LOOKUPS.get(table, ()):
            if fk not in df.columns:
                continue
            if fk == "order_id":
                df = self._times(df, fk, self.bridge())
            else:
                df = self._times(df, fk, self.keyed(lookup) if keys and lookup in KEYS else self.rows(lookup))
        return df

    def _bridge(self) -> DataFrame:
        """``(order_id, keys of the last version, ROWS)``."""
        orders = require(self.raw, "sales_order", "the order bridge")
        ids = existing(orders, [fk for fk, _ in LOOKUPS["sales_order"]])
        keyed = self.with_lookups(orders.select("order_id", *ids, ORD), "sales_order").where(F.col("order_id").isNotNull())
        keys = existing(keyed, ORDER_KEYS)
        last = keyed.groupBy("order_id").agg(F.max(F.struct(ORD, *keys)).alias("last"), F.sum(ROWS).alias(ROWS))
        return last.select("order_id", *[F.col(f"last.{k}").alias(k) for k in keys], ROWS)

    def fact(self, rows: DataFrame, table: str, key: str, payload: tuple[str, ...]) -> DataFrame:
        """The fact rows of some raw ``rows`` of ``table``, with their ordinal."""
        ident, payload = id_of(table), existing(rows, payload)
        fks = existing(rows, [fk for fk, _ in LOOKUPS[table]])
        found = self.with_lookups(rows.select(*dict.fromkeys([ident, *fks]), *payload, ORD), table)
        own = self.keys(table, key).withColumnRenamed(ident, "__own")
        found = left_id_join(found, own, ident, "__own")
        return repeated(found).select(key, *existing(found, [*ORDER_KEYS, "product_key"]), *payload, ORD)
