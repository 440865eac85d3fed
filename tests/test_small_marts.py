"""Cars, stock, staff, calendar, production and weather on a few invented rows with expected values."""

import datetime
import json
from decimal import Decimal

from martworks.plans import delivery, production, weather, workforce

DAY = datetime.datetime(2022, 3, 5)


def test_production_lines_and_repeated_load(spark):
    cells = spark.createDataFrame([(1, " [A1] nut, large ", " 5 "), (1, "total", "5"), (1, None, None)],
                                  "load_id int, label string, quantity string")
    flagged = production.clean_production_rows(cells)
    assert [r.clean_label for r in flagged.filter("clean").collect()] == ["[A1] nut large"]
    assert tuple(production.production_quality(flagged).first()) == (1, 3, 2, 1)
    raw = spark.createDataFrame([(1, "[A1] nut, large,5"), (2, "[B2] " + "x" * 100_050 + ",7"), (3, "no number")],
                                "line_id int, data string")
    parsed = production.parse_production_line(raw)
    assert [(r.part_number, len(r.product_name), r.quantity) for r in parsed.orderBy("line_id").collect()][:2] == [
        ("[A1]", 10, 5), ("[B2]", 100_050, 7)]
    types, output, mart = production.production_mart(None, None, parsed, DAY)
    assert mart.count() == 2
    again = production.production_mart(types, output, parsed, DAY)
    assert [t.count() for t in again] == [2, 2, 2]


def test_weather_keeps_stored_and_smallest_new_reading(spark):
    def body(city, time, temp):
        return (json.dumps({"location": {"name": city, "localtime": time}, "current": {"temp_c": temp}}),)

    first = spark.createDataFrame([body("Oslo", "2024-01-01 10:00", t) for t in (3.0, 1.0, 2.0)], "body string").repartition(3)
    table = weather.weather_observations(None, first)
    assert [(r.city, r.current_temp_c) for r in table.collect()] == [("Oslo", 1.0)]
    later = spark.createDataFrame([body("Oslo", "2024-01-01 10:00", 0.0), body("Oslo", "2024-01-01 10:15", 4.0),
                                   body(None, "2024-01-01 10:15", 4.0), ("{broken",)], "body string")
    assert sorted(r.current_temp_c for r in weather.weather_observations(table, later).collect()) == [1.0, 4.0]


def test_staffing_gaps_name_employees_and_hours(spark):
    staff = spark.createDataFrame(
        [(1, "Ann", 20, None, "cook", "A"), (2, "Bob", None, 3, "cook", "A"), (3, "Cid", 1, 1, "cook", None),
         (4, "Dee", 0, 0, None, "A")],
        "id int, name string, redh int, greenh int, state string, department string")
    got = {(r.department, r.state, r.name): (r.planned, r.filled, r.vacant, r.hours_owed, r.hours_banked, r.over_limit)
           for r in workforce.staffing_gaps(staff, [("cook", 3), ("boss", 1)]).collect()}
    assert got == {
        ("A", "cook", "Ann"): (3, 2, 1, 20, 0, True), ("A", "cook", "Bob"): (3, 2, 1, 0, 3, False),
        ("A", "boss", None): (1, 0, 1, None, None, None), ("A", "none", "Dee"): (0, 1, -1, 0, 0, False),
        ("A", None, None): (4, 3, 1, None, None, None),
        (None, "cook", "Cid"): (3, 1, 2, 1, 1, False), (None, "boss", None): (1, 0, 1, None, None, None),
        (None, None, None): (4, 1, 3, None, None, None)}


def test_repricing_changes_one_price_only(spark):
    # made-up menu with fields that no schema declares
    menu = [{"_id": "1", "name": "Iced LATTE", "price": 10.55, "category": "Напитки", "tags": ["a", None], "x": None},
            {"_id": "2", "name": "latte cake", "price": 7, "category": "Десерты"}, {"_id": "3", "name": None, "price": 1, "category": "Напитки"}]
    doc = {"_id": "r", "name": "R", "menu": menu, "phone": "007", "open": {"from": 9, "to": None}, "rating": None}
    plain = {"_id": "q", "name": "Q", "seats": 12}
    docs = spark.createDataFrame([("r", 1, json.dumps(doc)), ("q", 2, json.dumps(plain))], "object_id string, id long, object_value string")
    docs = docs.selectExpr("*", "'restaurants' AS collection", "timestamp_ntz'2024-01-01' AS update_ts")
    changed, written = delivery.reprice_menu_items(docs)
    assert [(r.item_id, float(r.old_price), float(r.new_price)) for r in changed.collect()] == [("1", 10.55, 12.66)]
    menu[0]["price"] = 12.66
    assert {r.object_id: json.loads(r.object_value) for r in written.collect()} == {"r": doc, "q": plain}
