"""The star schema as DataFrames: cleaned calendar, merged dimensions and kept facts.

``Star.from_feeds`` derives everything from the staged feeds in one lazy plan;
``Star.from_warehouse`` (see ``martlake.warehouse``) reads what a load wrote.
Reports take a ``Star`` and never care which one it is.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martlake.operators.cleaning import (CLEAN_CALENDAR_SQL, CLEAN_CUSTOMERS_SQL,
                                         CLEAN_PRODUCTS_SQL, CLEAN_STORES_SQL, clean_calendar)
from martlake.operators.cleaning import clean_customers, clean_products, clean_stores
from martlake.operators.dimensions import (latest_members, upsert_customers, upsert_products,
                                           upsert_stores)
from martlake.operators.facts import enrich_lines, kept_lines
from martlake.sources.feeds import Feeds


@dataclass(eq=False)
class Star:
    """Calendar, customers, products, stores and facts (kept sale lines).

    The ``*_ref`` fields name the columns that join facts to each dimension:
    surrogate keys in a stored warehouse, business ids in a star derived
    straight from the feeds (which then needs no key assignment at all).
    ``kept_totals`` gives the facts' totals by a grouping of the reports, if a warehouse keeps them.
    """

    calendar: DataFrame
    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    facts: DataFrame
    customer_ref: str = "customer_key"
    product_ref: str = "product_key"
    store_ref: str = "store_key"
    kept_totals: Callable[[str], DataFrame] | None = None

    @classmethod
    def from_feeds(cls, spark: SparkSession, base: str) -> "Star":
        return StagedStar(Feeds(spark, base)).report_star

    def pick(self, dim: DataFrame, ref: str, *cols) -> DataFrame:
        """The join column and ``cols`` (names or expressions) of a dimension, each once."""
        out, seen = [], set()
        for c in (ref, *cols):
            if isinstance(c, str):
                if c in seen:
                    continue
                seen.add(c)
            out.append(c)
        return dim.select(*out)


class StagedStar:
    """Cleaning and merging of the staged feeds, each step built once and shared."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @cached_property
    def calendar(self) -> DataFrame:
        return clean_calendar(self.feeds.calendar)

    @cached_property
    def customers(self) -> DataFrame:
        return upsert_customers(self.feeds.customers)

    @cached_property
    def products(self) -> DataFrame:
        return upsert_products(self.feeds.products)

    @cached_property
    def stores(self) -> DataFrame:
        return upsert_stores(self.feeds.stores)

    @cached_property
    def enriched(self) -> DataFrame:
        """First arrivals of the sale lines, checked."""
        return enrich_lines(self.feeds.sales, self.calendar, self.customers, self.products,
                            self.stores, first_only=True)

    @cached_property
    def facts(self) -> DataFrame:
        return kept_lines(self.enriched)

    @cached_property
    def star(self) -> Star:
        return Star(self.calendar, self.customers, self.products, self.stores, self.facts)

    @cached_property
    def customer_members(self) -> DataFrame:
        return latest_members(clean_customers(self.feeds.customers), "customer_id")

    @cached_property
    def product_members(self) -> DataFrame:
        return latest_members(clean_products(self.feeds.products), "product_id")

    @cached_property
    def store_members(self) -> DataFrame:
        return latest_members(clean_stores(self.feeds.stores), "store_id")

    @cached_property
    def enriched_by_id(self) -> DataFrame:
        """First arrivals of the sale lines, checked against dimensions without surrogate keys."""
        return enrich_lines(self.feeds.sales, self.calendar, self.customer_members,
                            self.product_members, self.store_members, first_only=True)

    @cached_property
    def facts_by_id(self) -> DataFrame:
        return kept_lines(self.enriched_by_id)

    @cached_property
    def report_star(self) -> Star:
        """The star joined on business ids: the same rows, without key assignment."""
        return Star(self.calendar, self.customer_members, self.product_members,
                    self.store_members, self.facts_by_id,
                    customer_ref="customer_id", product_ref="product_id", store_ref="store_id")


# DuckDB SQL for the star derived from the staged tables: a WITH-list that defines
# clean_calendar, customers, products, stores (latest kept extract per id) and facts
# (kept sale lines with dimension attributes), for tests of the reports.
def _latest(table: str, key: str) -> str:
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY extract_no DESC) AS rn FROM ({table})) WHERE rn = 1")


STAR_SQL = f"""
WITH clean_calendar AS ({CLEAN_CALENDAR_SQL}),
customers AS ({_latest(CLEAN_CUSTOMERS_SQL, "customer_id")}),
products AS ({_latest(CLEAN_PRODUCTS_SQL, "product_id")}),
stores AS ({_latest(CLEAN_STORES_SQL, "store_id")}),
first_lines AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER
    (PARTITION BY transaction_id, product_id ORDER BY arrival_seq) AS rn FROM txn_lines)
  WHERE rn = 1),
measured AS (
  SELECT l.transaction_id, l.product_id, l.arrival_seq, TRY_CAST(l.transaction_date AS DATE) AS transaction_date,
         c.time_key, l.customer_id, l.store_id, l.quantity, l.unit_price, l.discount_pct,
         l.return_quantity, l.source_system, l.net_revenue AS source_net_revenue,
         round(l.unit_price * l.quantity * l.discount_pct * 0.01, 2) AS discount_amount,
         p.margin_pct, p.product_id IS NOT NULL AS known_product
  FROM first_lines l
  LEFT JOIN clean_calendar c ON c.full_date = TRY_CAST(l.transaction_date AS DATE)
  LEFT JOIN products p ON p.product_id = l.product_id),
derived AS (
  SELECT *, unit_price * quantity - discount_amount AS net_revenue FROM measured),
clean_sales AS (
  SELECT d.* EXCLUDE (margin_pct, known_product),
         round(d.net_revenue * d.margin_pct * 0.01, 2) AS gross_profit
  FROM derived d
  WHERE d.time_key IS NOT NULL AND d.known_product
    AND d.customer_id IN (SELECT customer_id FROM customers)
    AND d.store_id IN (SELECT store_id FROM stores)
    AND d.quantity > 0 AND d.unit_price > 0 AND d.discount_pct >= 0
    AND d.return_quantity >= 0 AND d.return_quantity <= d.quantity
    AND d.source_system IN ('POS', 'ERP', 'E-commerce')
    AND d.net_revenue >= 0 AND round(d.net_revenue * d.margin_pct * 0.01, 2) >= 0)
"""
