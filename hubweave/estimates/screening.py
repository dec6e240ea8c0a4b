"""Bloom filter screening to cheaply find incoming names that are definitely not in the hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.operators.bloom import BloomFilter
from hubweave.sources.feeds import Feeds
from hubweave.sources.hub import Hub
from hubweave.sources.store import TableStore, open_store

SUMMARY = "summaries.known_domains"


def write_domain_bloom_filter(hub: Hub, store: TableStore) -> None:
    """Write a Bloom filter of the hub's domain names, using about three bytes per name."""
    bloom_filter = BloomFilter.build(hub["domain"], "fqdn")
    staged_words = store.stage(SUMMARY, bloom_filter.words)
    store.commit(replace={SUMMARY: staged_words}, marks={SUMMARY: bloom_filter.size})


def flag_maybe_known_names(names: DataFrame, store: TableStore) -> DataFrame:
    """Set `maybe_known` for each distinct `name` from the stored Bloom filter; false means new."""
    bloom_filter = BloomFilter(store.read(SUMMARY), store.marks[SUMMARY])
    return bloom_filter.screen(names, "name", flag="maybe_known")


def approx_known_domain_screen(
    spark: SparkSession,
    data_dir: str,
    hub_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build a Bloom filter of the hub's domains and check active add-on names against it."""
    store = open_store(spark, out_dir, "summaries")
    write_domain_bloom_filter(Hub.open(spark, data_dir, hub_dir), store)
    addons_df = Feeds.from_folder(spark, data_dir).active_addons
    return flag_maybe_known_names(
        addons_df.select(F.lower("virtkey").alias("name")), TableStore(store.folder)
    )
