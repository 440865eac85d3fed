"""Membership periods, network rank and peak outflow on rows written for these tests."""

import datetime as dt
from decimal import Decimal

import pytest

from martworks.plans.community import membership_periods, network_rank, with_messages
from tests.helpers import rows

NOON = dt.datetime(2024, 3, 1, 12)


def at(hours, micros=0):
    return NOON + dt.timedelta(hours=hours, microseconds=micros)


def test_membership_opens_once_and_may_be_renewed(spark):
    history = spark.createDataFrame(
        [(1, 7, "leave", at(0), None), (1, 7, "add", at(1), 9), (1, 7, "add", at(2), 8), (1, 7, "mute", at(2), 8),
         (1, 7, "leave", at(3), None), (1, 7, "leave", at(4), None), (1, 7, "create", at(5), None), (2, 7, "add", at(1), None)],
        "user_id long, group_id long, event string, event_dt timestamp_ntz, user_id_from long")
    dialogs = spark.createDataFrame(
        [(1, 7, at(0)), (1, 7, at(1)), (1, 7, at(2)), (1, 7, at(3)), (1, 7, at(9)), (1, None, at(2)), (2, 8, at(2))],
        "message_from long, message_group long, message_ts timestamp_ntz")
    assert rows(with_messages(membership_periods(history), dialogs)) == [
        (1, 7, at(1), at(3), 9, 2, at(1), at(2)), (1, 7, at(5), None, None, 1, at(9), at(9)), (2, 7, at(1), None, None, 0, None, None)]


def test_network_rank_solves_its_equation(spark):
    sent = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (3, 5), (5, 5), (6, None)]
    got = {r.user_id: r for r in network_rank(spark.createDataFrame(sent, "message_from long, message_to long")).collect()}
    assert {u: r.messages_received for u, r in got.items()} == {1: 1, 2: 2, 3: 3, 4: 0, 5: 1}
    score = dict.fromkeys(got, 0.2)
    links = [(a, b) for a, b in sent if b and a != b]
    for _ in range(200):
        silent = sum(s for u, s in score.items() if all(a != u for a, _ in links))
        score = {u: 0.15 / 5 + 0.85 * (silent / 5 + sum(score[a] / sum(x == a for x, _ in links) for a, b in links if b == u)) for u in score}
    assert {u: r.score for u, r in got.items()} == pytest.approx(score, rel=1e-3)


def test_network_of_nobody_is_empty(spark):
    assert network_rank(spark.createDataFrame([], "message_from long, message_to long")).count() == 0
