"""Jobs that keep their tables: a second run on the same store merges new documents."""

import json

import pytest

from martworks.operators.vault import hub_key
from martworks.plans import delivery, social

DOCS = "id bigint, collection string, object_id string, object_value string, update_ts timestamp_ntz"


def write_users(spark, root, users):
    rows = [(i, "users", user, json.dumps({"_id": user, "name": name, "login": user}), None)
            for i, (user, name) in enumerate(users)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/entity_docs.parquet")
    return str(root)


def test_users_keep_their_ids_and_take_new_names(spark, store, tmp_path):
    first = write_users(spark, tmp_path / "first", [("u2", "Ann"), ("u1", "Bob")])
    second = write_users(spark, tmp_path / "second", [("u0", "Cid"), ("u2", "Anna")])
    before = {r.user_id: (r.id, r.user_name) for r in delivery.dim_users_job(spark, first, store).collect()}
    after = {r.user_id: (r.id, r.user_name) for r in delivery.dim_users_job(spark, second, store).collect()}
    assert before == {"u2": (1, "Ann"), "u1": (2, "Bob")}
    assert after == {"u2": (1, "Anna"), "u1": (2, "Bob"), "u0": (3, "Cid")}


@pytest.mark.parametrize("job", [
    delivery.dim_users_job, delivery.dim_couriers_job, delivery.dim_restaurants_scd2_job, delivery.dim_orders_job,
    delivery.fact_deliveries_job, delivery.courier_ledger_monthly_job, delivery.settlement_report_job])
def test_second_run_on_the_same_documents_changes_nothing(spark, store, data_dir, job):
    root = f"{data_dir}/sf0.001"
    first = job(spark, root, store).collect()
    assert first and sorted(map(str, job(spark, root, store).collect())) == sorted(map(str, first))


def test_hub_keys_are_distinct_and_stable(spark, data_dir):
    hubs = social.vault_hubs_job(spark, f"{data_dir}/sf0.01")
    assert hubs.select("hub", "hk").distinct().count() == hubs.count()
    assert hubs.filter(hubs.hk != hub_key("users", "business_key")).filter("hub = 'users'").count() == 0
