"""Product pairs against counting them order by order."""

import random
from collections import Counter
from itertools import combinations

from starlayer.plans.mining import product_pairs_in_orders

SCHEMA = "order_number string, product_key long"


def test_pairs_equal_those_counted_order_by_order(spark):
    draw = random.Random(2)
    lines = [(draw.choice([None, *map(str, range(40))]), draw.choice([None, *range(8)])) for _ in range(200)]
    baskets = {}
    for order, product in lines:
        if product is not None:
            baskets.setdefault(order, set()).add(product)
    alone = Counter(p for basket in baskets.values() for p in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    expected = {(a, b, n, alone[a], alone[b], n * len(baskets) / (alone[a] * alone[b])) for (a, b), n in pairs.items() if n >= 5}
    fact = spark.createDataFrame(lines, SCHEMA)
    assert expected and {tuple(r) for r in product_pairs_in_orders(fact, 5).collect()} == expected
    assert product_pairs_in_orders(fact.limit(0), 5).collect() == []
