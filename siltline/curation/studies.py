"""Manually maintained study reference data: name mappings and attributes."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.values import row_uuid, split_camel_words
from siltline.lake.tables import Table
from siltline.operators.conform import conform
from siltline.operators.lookup import current_lookup, enrich, standardise
from siltline.operators.snapshots import latest_snapshot, latest_snapshot_per_group

STUDY_ATTRIBUTES = ("internal_study_name", "general_research_access", "active_study")


class StudyNameMapping:
    """Maps source study names to standard names using the latest mapping snapshot."""

    def __init__(self, mapping_snapshots: DataFrame) -> None:
        self.mapping_stack = mapping_snapshots

    @cached_property
    def mapping(self) -> DataFrame:
        """Lookup table with one ``standardised_name`` per ``source_name``."""
        return current_lookup(self.mapping_stack, "source_name", ["standardised_name"])

    def standardise(
        self, df: DataFrame, name: Column, output_col: str = "study_name"
    ) -> DataFrame:
        """Add the standardised name. Mappings are not transitive; unmapped names pass through."""
        return standardise(df, name, self.mapping, output_col)

    def latest_deliveries(self, snapshots: DataFrame, name: Column) -> DataFrame:
        """Add the standardised ``study_name`` and return the latest snapshot for each study."""
        return latest_snapshot_per_group(
            self.standardise(snapshots, name), ["study_name"]
        )


class StudyDirectory(StudyNameMapping):
    """Study lookups based on the latest snapshots of the name mapping and the study list."""

    def __init__(
        self, mapping_snapshots: DataFrame, study_list_snapshots: DataFrame
    ) -> None:
        super().__init__(mapping_snapshots)
        self.list_stack = study_list_snapshots

    @cached_property
    def studies(self) -> DataFrame:
        """Lookup table with one row of attributes per ``protocol_number``."""
        return current_lookup(self.list_stack, "protocol_number", STUDY_ATTRIBUTES)

    def describe(self, df: DataFrame) -> DataFrame:
        """Join study attributes on ``study_name``. Unlisted studies get null attributes."""
        return enrich(df, F.col("study_name"), self.studies)

    def find_protocols(self, tests: DataFrame) -> DataFrame:
        """Look up the ``protocol_number`` for each computer test's camel-case ``study_name``."""
        spaced = tests.withColumn("spaced_name", split_camel_words(F.col("study_name")))
        standardised = self.standardise(spaced, F.col("spaced_name"), "standard_name")
        protocols = current_lookup(
            self.list_stack, "internal_study_name", ["protocol_number"]
        )
        return enrich(standardised, F.col("standard_name"), protocols)


def publish_latest_upload(table: Table, snapshots: DataFrame, id_col: str) -> DataFrame:
    """Overwrite a curated table with the latest snapshot, adding a surrogate key to each row."""
    latest = conform(latest_snapshot(snapshots), drop_temporal=False)
    return table.replace(latest.withColumn(id_col, row_uuid()))
