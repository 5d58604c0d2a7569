"""Taking the identity of lapsed customers out of the warehouse.

Names go, and ids become substitutes that cannot be worked out from the old ones: they are
hashes with a secret that is drawn for the run and kept nowhere. Sales stay as they are.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_dimension
from salesmart.plans.publish import commit_and_renew
from salesmart.session import new_work_folder
from salesmart.sources.store import CORRECTIONS_TABLE, QUARANTINE_TABLE, STAGING_TABLE, Warehouse, WarehouseStore

LAPSED_YEARS = 2
# Substitutes begin like this, so a later run leaves them alone.
ERASED = "erased-"


@dataclass(frozen=True)
class ErasureResult:
    """How many customers were erased, and the warehouse afterwards."""

    erased: int
    warehouse: Warehouse


def lapsed_customers(fact: DataFrame, years: int = LAPSED_YEARS) -> DataFrame:
    """customer_id of customers without an order in the `years` up to the latest one."""
    since = F.add_months(fact.agg(F.max("order_date")).scalar(), -12 * years)
    return fact.groupBy("customer_id").agg(F.max("order_date").alias("latest")).where(F.col("latest") < since).select("customer_id")


def erase_lapsed_customers(store: WarehouseStore, years: int = LAPSED_YEARS) -> ErasureResult:
    """Give lapsed customers a substitute id and no name, in every table at once.

    The customer dimension, the fact and the stored export change together with the published
    views, or not at all; a second run changes nothing. Corrections and quarantined lines of a
    lapsed customer are left out from then on. Files that earlier loads and runs wrote still
    hold the old values: remove superseded folders of the store and old work folders
    afterwards, as this library deletes nothing.
    """
    version = store.require_version()
    wh, parts = store.read(version), store.visible_parts(version)
    append, folder, secret = store.begin_append(version), new_work_folder(store.spark, "lapsed"), secrets.token_hex(32)

    def substitute(customer: str) -> Column:
        return F.concat(F.lit(ERASED), F.sha2(F.concat(F.lit(secret), customer), 256).substr(1, 32))

    # Only the substitutes are stored; each row computes its own to see whether it is among them.
    lapsed = lapsed_customers(wh.fact, years).where(~F.startswith("customer_id", F.lit(ERASED)))
    lapsed.select(substitute("customer_id").alias("_substitute")).write.parquet(folder)
    substitutes = store.spark.read.parquet(folder).withColumn("_lapsed", F.lit(True))
    erased = substitutes.count()
    if not erased:
        return ErasureResult(0, wh)

    def without_identity(df: DataFrame) -> DataFrame:
        found = join_dimension(df.withColumn("_substitute", substitute("customer_id")), substitutes, ["_substitute"], "left")
        changed = {"customer_id": F.when(F.col("_lapsed"), F.col("_substitute")).otherwise(F.col("customer_id"))}
        if "customer_name" in df.columns:
            changed["customer_name"] = F.when(F.col("_lapsed").isNull(), F.col("customer_name"))
        return found.withColumns(changed).select(*df.columns)

    def of_others(df: DataFrame, customer: str) -> DataFrame:
        keyed = df.withColumn("_substitute", substitute(customer))
        return join_dimension(keyed, substitutes, ["_substitute"], "left_anti").select(*df.columns)

    for table in ("dim_customer", "fact_sales", STAGING_TABLE):
        store.write_table(version, table, without_identity(store.read_table(table, version)), append)
    changes = {"dim_customer": True, "fact_sales": True, STAGING_TABLE: True}
    for table, customers in {CORRECTIONS_TABLE: ("old.customer_id", "new.customer_id"), QUARANTINE_TABLE: ("customer_id",)}.items():
        if parts[table]:
            store.write_table(version, table, reduce(of_others, customers, store.read_table(table, version)), append)
            changes[table] = True
    after = store.visible_parts(version, append, changes)
    commit_and_renew(store, version, after, lambda: store.commit_append(version, append, changes))
    return ErasureResult(erased, store.read(version, after))
