"""Replays of landings against recomputing a wallet's days after each landing."""

from __future__ import annotations

import datetime as dt
import random
import time

from walletyield.operators.landings import changed_days, last_days

START = dt.date(2024, 1, 1)
END = START + dt.timedelta(40)


def day(n: int) -> dt.date:
    return START + dt.timedelta(n)


def random_versions(rng: random.Random, days: int, landing) -> list[dict]:
    """Closes of random days, each landing at a random time, some of them corrected by later landings."""
    seen = {(rng.randrange(days), rng.randrange(days + 5)) for _ in range(rng.randrange(1, 2 * days))}
    return [{"date": day(d), "landing": landing(late), "balance_after": rng.randrange(3)} for d, late in seen]


def test_changed_days_equal_a_recomputation():
    rng = random.Random(5)

    def table(versions, known):
        """Balance and gap of each day, from the versions that landed by then."""
        closes = {v["date"]: v["balance_after"] for v in sorted(versions, key=lambda v: v["landing"]["landed_at"]) if known(v)}
        dated = sorted(d for d in closes if d)
        gaps = {d: (d - before).days for before, d in zip(dated, dated[1:])}
        return {d: (b, gaps.get(d, 0)) for d, b in closes.items()}

    for _ in range(300):
        versions = random_versions(rng, 12, lambda n: {"landed_at": n, "source_file": "f"})
        versions += [{"date": None, "landing": {"landed_at": n, "source_file": "f"}, "balance_after": n} for n in (3, 5)]
        want = set()
        for at in {v["landing"]["landed_at"] for v in versions}:
            old = table(versions, lambda v: v["landing"]["landed_at"] < at)
            new = table(versions, lambda v: v["landing"]["landed_at"] <= at)
            want |= {(at, d, *old[d], *new[d]) for d in old if old[d] != new[d]}
        rows = [(r["landing"]["landed_at"], r["date"], r["old_balance"], r["old_gap"], r["new_balance"], r["new_gap"]) for r in changed_days(versions)]
        assert {r for r in rows if r[2:4] != r[4:6]} == want
        assert len(rows) == len(set(rows))


def test_last_days_leave_each_night_the_close_it_knows():
    """A run sees, for each day before it, the newest close known by then; a day is first seen the night after it."""
    rng = random.Random(6)
    for _ in range(300):
        versions = random_versions(rng, 12, lambda n: day(n + 1))
        spans = last_days(versions, END)
        assert len(spans) == len(versions)
        for run in range(1, 42):
            for d in range(run):
                known = [v for v in versions if v["landing"] <= day(run) and v["date"] <= day(d)]
                if known and day(d) <= END:
                    seen = max(known, key=lambda v: (v["date"], v["landing"]))
                    assert any(s["date"] == seen["date"] and s["landing"] == seen["landing"] and s["until"] >= day(d) for s in spans)


def test_wallets_with_thousands_of_days_take_one_pass():
    versions = [{"date": day(n), "landing": {"landed_at": n + n % 7, "source_file": "f"}, "balance_after": n} for n in range(20_000)]
    nights = [v | {"landing": day(v["landing"]["landed_at"] + 1)} for v in versions]
    began = time.monotonic()
    assert len(changed_days(versions)) > 5000
    assert len(last_days(nights, day(20_000))) == 20_000
    assert time.monotonic() - began < 10
