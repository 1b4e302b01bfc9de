"""Published models: the catalog's SQL views hold what the DataFrame models build."""

from __future__ import annotations

import os
import re

import pytest

from nightledger import jobs

from .conftest import plan_text

BUILT = {
    "stg_listings": jobs.stage_listings, "stg_calendar": jobs.stage_calendar,
    "stg_generated_reviews": jobs.stage_reviews, "stg_amenities_changelog": jobs.stage_amenity_changes,
    "int_amenities_daily": jobs.amenities_daily, "int_reviews_daily": jobs.reviews_daily,
    "int_listing_calendar_enriched": jobs.listing_calendar_enriched, "fct_listing_day": jobs.listing_day_fact,
}


@pytest.fixture(scope="module")
def published(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    return folder, jobs.model_catalog(spark, folder).collect()


def test_every_column_is_documented(spark, published):
    folder, rows = published
    built = {name: build(spark, folder) for name, build in BUILT.items()}
    assert {(r.model, r.column_name, r.data_type) for r in rows} == {(n, c, t) for n, df in built.items() for c, t in df.dtypes}
    assert {r.kind for r in rows if r.model == "fct_listing_day"} == {"table"}
    assert {r.kind for r in rows if r.model != "fct_listing_day"} == {"view"}
    reviews = {r.column_name: r for r in rows if r.model == "stg_generated_reviews"}
    assert reviews["review_id"].null_count == 0
    assert reviews["review_score"].null_count == built["stg_generated_reviews"].where("review_score IS NULL").count()


def test_listing_attributes_do_not_travel_with_the_nights_by_day(spark, published):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(spark.table("intermediate.int_listing_calendar_enriched"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_day = [step for step in plan.split("\n\n") if re.search(r"hashpartitioning\(listing_id#\w+, date#", step)]
    assert by_day and not any("host_name" in step for step in by_day)
