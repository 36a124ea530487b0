"""Customer history against a plain version, whatever the order of arrival."""

import datetime as dt
import random

import pytest

from starlayer import jobs
from starlayer.plans import history
from starlayer.schemas import BRONZE
from starlayer.session import checkpoint_dir
from starlayer.sources.catalog import TableStore

GENDERS = {"F": "Female", "M": "Male"}


def expected_periods(records):
    """(id, names, gender, from, to, current), one customer after the other."""
    out = set()
    for customer in {r[0] for r in records} - {None}:
        own = [r for r in records if r[0] == customer]
        dates = sorted({r[6] for r in own if r[6]}) or [None]
        periods = []
        for date in dates:
            # Raw values decide between records of one date, NULL before the smallest.
            kept = min((r for r in own if r[6] == date), key=lambda r: [(v is not None, v or "") for v in r[1:6]])
            attributes = (kept[1], kept[2] and kept[2].strip(" "), kept[3], "n/a", GENDERS.get(kept[5], "n/a"))
            if not periods or periods[-1][0] != attributes:
                periods.append((attributes, date))
        for i, (attributes, date) in enumerate(periods):
            last = i == len(periods) - 1
            out.add((customer, *attributes, date, None if last else periods[i + 1][1] - dt.timedelta(1), last))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_same_history(spark, seed):
    checkpoint_dir(spark)
    draw = random.Random(seed)
    days = [None] + [dt.date(2024, 1, d) for d in range(1, 8)]
    records = [(draw.choice([None, *range(12)]), "K", draw.choice(["Ann", " Ann", "Eve", None]), "Lee", None, draw.choice("FM"), draw.choice(days)) for _ in range(90)]
    records += records[:10] + [(99, "K", None, None, None, None, None)]
    draw.shuffle(records)
    store = TableStore(spark, f"history_{seed}_")
    for batch, start in [("first_load", 0), ("b_2", 40), ("b_1", 60), ("b_1", 60), ("b_3", 80)]:
        end = {0: 40, 40: 60, 60: 80, 80: len(records)}[start]
        history.add_batch(store, spark.createDataFrame(records[start:end], BRONZE["crm_cust_info"]), batch)
    stored = history.stored_periods(store).select("cust_id", *history.ATTRIBUTES, "valid_from", "valid_to", "is_current")
    found = [tuple(r) for r in stored.collect()]
    assert len(found) == len(set(found)) and set(found) == expected_periods(records)


def test_current_periods_are_the_clean_customers(spark, odd_dir):
    found = jobs.customer_history(spark, odd_dir)
    again = jobs.customer_history(spark, odd_dir)
    assert sorted(map(str, found.collect())) == sorted(map(str, again.collect()))
    delivered = {r[0] for r in jobs.stable_customer_keys(spark, odd_dir).where("first_batch is not null").select("cust_id").collect()}
    current = {r.cust_id for r in found.where("is_current").collect()}
    assert current == {r.cust_id for r in jobs.silver_customers(spark, odd_dir).select("cust_id").collect()} | delivered
