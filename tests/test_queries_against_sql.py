"""Queries expressible in SQL must exactly match DuckDB's results on the same tables."""

import pytest

from siltline.curation import expected_sql as curation_sql
from siltline.curation import queries as curation
from siltline.sources import queries as sources
from siltline.transform import queries as transform
from tests.support import assert_matches_sql, override_spark_conf


def test_results_match_sql_with_aqe_and_ansi_mode_disabled(spark, data_dir):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.ansi.enabled": False}
    ):
        forms_df = curation.curate_forms(spark, data_dir)
        assert_matches_sql(forms_df, curation_sql.CURRENT_FORMS, data_dir)
