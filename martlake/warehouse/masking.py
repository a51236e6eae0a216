"""Copies of a warehouse for test and analytics teams, without customers' ids, names or contact data."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.operators.cleaning import UNKNOWN_EMAIL, UNKNOWN_PHONE
from martlake.warehouse.loads import DIMENSIONS, stored_star
from martlake.warehouse.store import Warehouse

MASKED_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone"]
# They say that a value is missing, and nothing of the customer.
SHOWN = {"email": UNKNOWN_EMAIL, "phone": UNKNOWN_PHONE}


def _pseudonym(name: str, secret: str) -> Column:
    """160 bits of a keyed hash of the customer's id and the value; null for null.

    The key enters twice, so that a hash can't be continued without it. As the id takes part,
    equal names of different customers get different pseudonyms, and how common a name is says
    nothing.
    """
    inner, outer = (sha256(f"{part}:{name}:{secret}".encode()).hexdigest() for part in ("inner", "outer"))
    value = F.concat(F.lit(inner), F.length("customer_id").cast("string"), F.lit(":"), F.col("customer_id"), F.col(name))
    hashed = F.substring(F.sha2(F.concat(F.lit(outer), F.sha2(value, 256)), 256), 1, 40)
    masked = F.concat(hashed, F.lit("@masked.invalid")) if name == "email" else hashed
    return F.when(F.col(name) == SHOWN[name], F.col(name)).otherwise(masked) if name in SHOWN else masked


def mask_customers(customers: DataFrame, secret: str) -> DataFrame:
    """The customers with pseudonyms for ids, names and contact data; every other column stays.

    The same secret gives the same pseudonyms in every copy. It stands in the query plan, so
    keep the event logs of this job as safe as the secret itself.
    """
    return customers.withColumns({name: _pseudonym(name, secret) for name in MASKED_COLUMNS})


def masked_copy(wh: Warehouse, target: str, secret: str) -> Warehouse:
    """Write the calendar, dimensions and facts to a new warehouse at ``target``, with masked customers.

    Surrogate keys stay, so joins and reports work as before. Logs, quarantined lines and older
    snapshots are not copied. Facts come last: a copy that stops early has none.
    """
    star, copy = stored_star(wh), Warehouse.create(wh.spark, target)
    copy.load_calendar_once(star.calendar)
    tables = {"customers": mask_customers(star.customers, secret), "products": star.products, "stores": star.stores}
    for name, _, key_col, _ in DIMENSIONS:
        copy.write_dimension(name, tables[name], key_col, 0)
    copy.copy_facts(star.facts)
    return copy


def customer_totals(wh: Warehouse) -> DataFrame:
    """Every customer's attributes with their number of transactions and net revenue, 0 without sales."""
    star = stored_star(wh)
    sold = star.facts.groupBy("customer_key").agg(F.count_distinct("transaction_id").alias("transactions"), F.sum("net_revenue").alias("revenue"))
    return star.customers.join(sold, "customer_key", "left").select(
        *MASKED_COLUMNS, "loyalty_tier", "region", "city", "country", "age_group", "registration_date", "is_active",
        F.coalesce("transactions", F.lit(0)).alias("total_transactions"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("total_net_revenue"))
