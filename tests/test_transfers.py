"""Matched transfers and traced funds against plain Python that lists every fitting pair and every trail."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.conftest import table_dir
from walletyield import jobs
from walletyield.operators import transfers
from walletyield.sources import read_table

SCHEMA = "user_id string, transaction_id string, time timestamp_ntz, amount decimal(18,2), is_credit boolean"


def plain_pairs(rows):
    """Greedy matching over the sorted list of all fitting pairs; ``rows`` as in SCHEMA."""
    debits = [r for r in enumerate(rows) if not r[1][4]]
    credits_by_amount = {}
    for k, r in enumerate(rows):
        if r[4]:
            credits_by_amount.setdefault(r[3], []).append((k, r))
    fits = []
    for i, d in debits:
        for j, c in credits_by_amount.get(d[3], []):
            gap = (c[2] - d[2]).total_seconds()
            if 0 <= gap <= 600 and c[0] != d[0]:
                fits.append(((gap, d[2], d[1], d[0], c[1], c[0]), i, j))
    taken, out = set(), []
    for _, i, j in sorted(fits, key=lambda f: f[0]):
        if i not in taken and j not in taken:
            taken |= {i, j}
            out.append((rows[i][3], *rows[i][:3], *rows[j][:3]))
    for k, r in enumerate(rows):
        if k not in taken:
            out.append((r[3], None, None, None, *r[:3]) if r[4] else (r[3], *r[:3], None, None, None))
    return out


def plain_traces(pairs, start):
    """{wallet: (hops, earliest arrival)} by following (wallet, arrival) states hop by hop."""
    links = [p for p in pairs if p[1] and p[4]]
    found, states, hops = {start: (0, None)}, {(start, dt.datetime.min)}, 0
    seen = set(states)
    while states:
        hops += 1
        states = {(p[4], p[6]) for p in links for wallet, at in states if p[1] == wallet and p[3] >= at} - seen
        seen |= states
        for wallet, at in states:
            if wallet != start:
                least, first = found.get(wallet, (hops, at))
                found[wallet] = (least, min(first, at))
    return found


def matched(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_matches_are_the_closest_pairs_first(spark, seed):
    """Few amounts, wallets and times, so that ties, own credits and nested pairs abound."""
    pick = random.Random(seed)
    start = dt.datetime(2024, 1, 1, 23, 50)
    rows = [
        (f"u{pick.randint(0, 4)}", f"t{pick.randint(0, 400)}", start + dt.timedelta(seconds=pick.choice([1, 60, 200]) * pick.randint(0, 30)),
         Decimal(pick.randint(1, 2)), pick.random() < 0.5)
        for _ in range(300)
    ]
    rows = list(dict.fromkeys(rows))
    found = transfers.match_transfers(spark, spark.createDataFrame(rows, SCHEMA))
    pairs = plain_pairs(rows)
    assert matched(found) == sorted(pairs, key=repr)
    traced = {r.user_id: (r.hops, r.first_reached_at) for r in transfers.trace_funds(spark, found, "u1").collect()}
    assert traced == plain_traces(pairs, "u1")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_jobs_match_plain_python(spark, data_root, tables):
    folder = table_dir(data_root, tables)
    every = transfers.wallet_transfers(read_table(spark, folder, "wallet_transactions")).collect()
    expected = plain_pairs([tuple(r) for r in every])
    assert matched(jobs.transfer_pairs(spark, folder)) == sorted(expected, key=repr)
    traced = {r.user_id: (r.hops, r.first_reached_at) for r in jobs.traced_funds(spark, folder).collect()}
    assert traced == plain_traces(expected, "user_0000000001")


def test_money_moves_on_only_after_it_came_in(spark):
    """A long way that arrives earlier counts for the arrival, a short one for the hops; a circle ends."""
    def at(minute):
        return dt.datetime(2024, 1, 1, 12, minute)

    links = [("a", 0, "b", 1), ("b", 1, "c", 2), ("c", 2, "d", 3), ("a", 8, "d", 9), ("d", 4, "e", 5), ("b", 0, "x", 1), ("e", 6, "b", 7)]
    rows = [(Decimal(k), u, f"t{k}", at(m), v, f"s{k}", at(n)) for k, (u, m, v, n) in enumerate(links)]
    columns = "amount decimal(18,2), debit_user_id string, debit_transaction_id string, debit_time timestamp_ntz, "
    pairs = spark.createDataFrame(rows, columns + "credit_user_id string, credit_transaction_id string, credit_time timestamp_ntz")
    traced = {r.user_id: (r.hops, r.first_reached_at) for r in transfers.trace_funds(spark, pairs, "a").collect()}
    assert traced == {"a": (0, None), "b": (1, at(1)), "c": (2, at(2)), "d": (1, at(3)), "e": (4, at(5))} == plain_traces(rows, "a")
    assert [tuple(r) for r in transfers.trace_funds(spark, pairs, "nobody").collect()] == [("nobody", 0, None)]
    assert transfers.match_transfers(spark, spark.createDataFrame([], SCHEMA)).count() == 0
