"""Marts and loaders on a few invented rows with expected values."""

import datetime as dt
from decimal import Decimal

from martworks.functions.keys import uuid3
from martworks.operators.relational import union_distinct
from martworks.plans import cafes, plates, workforce
from martworks.sources import http
from martworks.streaming import campaigns
from tests.helpers import rows

DAY = lambda d, month=1, year=2022: dt.date(year, month, d)


def test_cafes_are_normalised_by_name(spark):
    raw = spark.createDataFrame(
        [(DAY(1), "Ora", "bar", 10.5, "Ann", "1"), (DAY(2), "Ora", "bar", 12.0, "Bob", "2"),
         (DAY(3), "Ora", "bar", 11.0, "Ann", "1"), (DAY(1), "Dot", "cafe", 9.0, "Ann", "1")],
        "report_date date, cafe_name string, type string, avg_check double, manager string, manager_phone string")
    menu = spark.createDataFrame([("Ora", '{"Soup": {"Borsch": 5.5}}')], "cafe_name string, menu string")
    found = cafes.cafe_normalize(raw, menu)
    assert rows(found["restaurants"].select("name", "type", "menu")) == [("Ora", "bar", {"Soup": {"Borsch": Decimal("5.50")}})]
    assert rows(found["managers"].select("name", "phone")) == [("Ann", "1"), ("Bob", "2")]
    assert rows(found["sales"].select("date", "avg_check")) == [
        (DAY(1), Decimal("10.50")), (DAY(2), Decimal("12.00")), (DAY(3), Decimal("11.00"))]
    tenure = cafes.manager_tenure(raw)
    names = raw.select("cafe_name").distinct().withColumn("restaurant_uuid", uuid3("cafe_name"))
    people = raw.select("manager").distinct().withColumn("manager_uuid", uuid3("manager"))
    assert rows(tenure.join(names, "restaurant_uuid").join(people, "manager_uuid").select("cafe_name", "manager", "start_date", "end_date")) == [
        ("Dot", "Ann", DAY(1), DAY(1)), ("Ora", "Ann", DAY(1), DAY(3)), ("Ora", "Bob", DAY(2), DAY(2))]
    assert [(r.cafe_name, r.managers) for r in cafes.manager_turnover(tenure, names).collect()] == [("Ora", 2), ("Dot", 1)]
    phones = cafes.renumber_phones(found["managers"])
    assert rows(phones.select("name", "phones")) == [("Ann", ["8-800-2022-100", "1"]), ("Bob", ["8-800-2022-101", "2"])]


def test_checks_year_over_year(spark):
    checks = spark.createDataFrame([(1, "Ora", "bar", DAY(1, year=y), Decimal(a)) for y, a in (
        (2020, 10), (2020, 20), (2021, 30), (2023, 99), (2024, 15))], "cafe_id int, cafe_name string, cafe_type string, date date, amount decimal(12,2)")
    found = cafes.check_year_over_year(checks).select("year", "avg_check", "prev_avg_check", "change_pct")
    assert [tuple(None if x is None else float(x) for x in r) for r in rows(found)] == [(2020, 15, None, None), (2021, 30, 15, 100), (2024, 15, 30, -50)]


def test_shifts_swap_next_month(spark):
    staff = spark.createDataFrame([(1, "Ann", "a", 1), (2, "Bob", "a", 2), (3, "Cid", "a", 1), (4, "Dee", "a", None)],
                                  "id int, name string, department string, workingshift int")
    assert [r[3] for r in rows(workforce.rotate_shifts(staff, 4))] == [2, 1, 2, 1]
    assert [r[3] for r in rows(workforce.rotate_shifts(staff, 5))] == [2, 1, 2, 2]
    roster = workforce.shift_roster(staff, 3).select("roster", "shift", "headcount", "name")
    assert rows(roster) == [("current", 1, 2, "Ann"), ("current", 1, 2, "Cid"), ("current", 2, 1, "Bob"), ("next", 1, 2, "Bob"),
                            ("next", 1, 2, "Dee"), ("next", 2, 2, "Ann"), ("next", 2, 2, "Cid")]


def test_union_distinct_aligns_by_name(spark):
    a, b = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "k int, v string"), spark.createDataFrame([("x", 1), (None, None), ("y", 2)], "v string, k int")
    assert rows(union_distinct(a, b)) == [(1, "x"), (2, "y"), (None, None)]


def test_plate_feature_row(spark):
    # made-up camera read
    read = spark.createDataFrame([("A123BC77", "A123BC777", "[0.9, 0.5, 1.0]", "[0.2, 0.8]", "2024-03-04 15:10:00", 0.7, 1, 0.6, "k", "c")],
                                 "regno_recognize string, afts_regno_ai string, afts_regno_ai_char_scores string, afts_regno_ai_length_scores string, "
                                 "time_check string, afts_regno_ai_score double, direction int, recognition_accuracy double, camera_type string, camera_class string")
    r = plates.plate_features(read).first()
    assert (r.max_sym_score, r.min_sym_score, r.max_len_score, r.ai_len, r.cam_len) == (1.0, 0.5, 0.8, 9, 8)
    assert (r.weekday, r.month, r.hour) == ("Monday", "March", 15)


def test_messages_are_parsed_and_bad_ones_give_nulls(spark):
    df = spark.createDataFrame([(1, '{"restaurant_id": "r", "datetime_created": 5}'), (2, '{"restaurant_id": "r"'), (3, None)], "id int, value string")
    assert rows(campaigns.stream_parse(df).select("id", "restaurant_id", "datetime_created")) == [(1, "r", 5), (2, None, None), (3, None, None)]


def test_snapshot_fetches_each_url_once(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def fetch(url):
        if url != "root":
            (calls / f"{url}-{dt.datetime.now().timestamp()}").write_text("")
        return 200, '{"people": "p", "films": "f"}' if url == "root" else f"[{url}]"

    found = http.snapshot_api(spark, "root", f"file://{tmp_path}/out", fetch)
    assert rows(found.select("category", "body")) == rows(found.select("category", "body")) == [("films", "[f]"), ("people", "[p]")]
    assert len(list(calls.iterdir())) == 2
    assert rows(spark.read.text(f"file://{tmp_path}/out").select("category", "value")) == [("films", "[f]"), ("people", "[p]")]
