"""Master tables of the sites, subjects, visits and raters found in the source deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.functions.values import is_present
from siltline.lake.lakehouse import Lakehouse

# Ordered from the finest grain to the coarsest.
MASTER_KEYS = {
    "visits": ("stdynm", "sitenum", "scrnum", "visitnm"),
    "subjects": ("stdynm", "sitenum", "scrnum"),
    "sites": ("stdynm", "sitenum"),
}


def write_master_tables(lake: Lakehouse, responses: DataFrame) -> dict[str, DataFrame]:
    """Write ``curated.visits``, ``subjects`` and ``sites``, each with a ``response_count``.

    The responses are scanned once; each coarser level is rolled up from the table just written.
    """
    tables = {}
    source_df = responses.withColumn("response_count", F.lit(1))
    for level, key in MASTER_KEYS.items():
        totals = source_df.groupBy(*key).agg(
            F.sum("response_count").alias("response_count")
        )
        source_df = tables[level] = lake.table(f"curated.{level}").replace(totals)
    return tables


def summarise_raters(forms: DataFrame) -> DataFrame:
    """Count forms and distinct studies per rater email address."""
    return (
        forms.where(is_present(F.col("rater_email_address")))
        .groupBy("rater_email_address")
        .agg(
            F.count("*").alias("form_count"),
            F.count_distinct("study_name").alias("study_count"),
        )
    )
