"""Jobs that ingest and monitor the raw feeds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.operators import erasure
from tvmeasure.operators.feeds import check_load_health, union_all
from tvmeasure.plans.feeds.landing import LandedFeed
from tvmeasure.sources.schemas import FEEDS
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Source, Tables


def feed_partition_load(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the four feeds, quarantine invalid rows and partition by load date and country.

    Returns the read, duplicate, quarantined and written row counts per feed, date and country.
    Reloading into the same ``output`` overwrites only the dates present in ``source``.
    """
    tables = Tables.open(spark, source)
    out = Output(spark, output)

    @inheritable_thread_target(spark)
    def load_feed(name: str) -> DataFrame:
        return LandedFeed(out, name).load(tables.declared(name))

    # Load concurrently: the feeds are independent, and the smaller ones underutilize the cluster.
    with ThreadPoolExecutor(len(FEEDS)) as pool:
        return union_all(pool.map(load_feed, FEEDS))


def feed_health(spark: SparkSession, source: Source) -> DataFrame:
    """Detect missing, low-volume, high-volume and late daily loads before reports use them."""
    tables = Tables.open(spark, source)
    return check_load_health({name: tables[name] for name in FEEDS})


def opt_out_erasure(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write copies of the feeds and the identity map without the TVs that opted out of tracking.

    Their ad events are retained with the ids masked. The copies, under ``erased``, replace earlier
    versions and are validated after writing. ``erasure_audit`` reconciles the row counts and
    contains no ids. The inputs and superseded copies are not deleted.
    """
    tables = Tables.open(spark, source)
    out = Output(spark, output)
    opt_out_ids = erasure.OptOutIds(tables["identity_map"])
    audits = []
    for name in ("identity_map", *FEEDS):
        erased_df = opt_out_ids.erase(tables.declared(name))
        published_df = out.publish(f"erased/{name}", erased_df.drop("masked"))
        if opt_out_ids.occur_in(published_df):
            raise RuntimeError(f"the copy of {name} still holds ids that opted out")
        counts = erasure.audit_erasure(tables[name], erased_df, published_df)
        audits.append(counts.select(F.lit(name).alias("table_name"), "*"))
    return out.publish("erasure_audit", union_all(audits))
