"""Campaign streams: stops between the two sinks, and what campaigns bring."""

import json

import pytest
from martworks.streaming import campaigns, campaigns_sql
from tests.helpers import rows, same_multiset


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_campaign_jobs_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    feedback = campaigns.stream_campaign_restart_job(spark, root).drop("trigger_datetime_created")
    for found, sql in ((feedback, campaigns_sql.CAMPAIGN_FEEDBACK_SQL),
                       (campaigns.campaign_conversion_job(spark, root), campaigns_sql.CAMPAIGN_CONVERSION_SQL)):
        ok, message = same_multiset(found, root, sql)
        assert ok, message


def test_batch_clock_decides_without_another(spark):
    now = spark.sql("SELECT unix_timestamp(current_timestamp())").first()[0]
    table = spark.createDataFrame([(1, 0, now + 1000), (2, 0, now - 1000), (3, now + 1000, now + 2000), (4, 0, None)],
                                  "id int, adv_campaign_datetime_start long, adv_campaign_datetime_end long")
    assert rows(campaigns.active_campaigns(table).select("id")) == [(1,)]
