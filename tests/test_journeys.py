from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.helpers import assert_same_rows, parse_ts, collect_by_key
from worthline.operators.journeys import markov_attribution
from worthline.queries import marketing
from worthline.queries.inputs import load_typed_logs
from worthline.sources.schemas import LOG_SCHEMAS
from worthline.sources.tables import create_small_dataframe


def reference_markov_attribution(visits, orders, costs):
    """Yield the expected attribution rows, computing removal effects by fixed-point iteration."""
    first_order_ts = {}
    journeys = defaultdict(list)
    spend = Counter()
    for order in orders:
        first_order_ts[order.uid] = min(
            order.buy_ts, first_order_ts.get(order.uid, order.buy_ts)
        )
    for visit in sorted(visits, key=lambda visit: (visit.start_ts, visit.source_id)):
        if visit.start_ts <= first_order_ts.get(visit.uid, visit.start_ts):
            journeys[visit.uid].append(visit.source_id)
    for cost in costs:
        spend[cost.source_id] += cost.costs
    transitions = defaultdict(Counter)
    for uid, sources in journeys.items():
        for state, next_state in pairwise(
            ["start", *sources, "bought" if uid in first_order_ts else "lost"]
        ):
            transitions[state][next_state] += 1

    def conversion_prob(removed_source):
        probs = Counter(bought=1)
        for _ in range(200):
            for state in transitions.keys() - {removed_source}:
                weighted_sum = sum(
                    count * probs[next_state]
                    for next_state, count in transitions[state].items()
                )
                probs[state] = weighted_sum / transitions[state].total()
        return probs["start"]

    base_prob = conversion_prob(None)
    n_buyers = len(first_order_ts.keys() & journeys)
    effects = {
        source: 1 - conversion_prob(source) / base_prob
        for source in transitions.keys() - {"start"}
    }
    for source, effect in effects.items():
        credit = n_buyers * effect / sum(effects.values())
        cost = spend[source] / credit if source in spend and credit else None
        n_journeys = sum(source in sources for sources in journeys.values())
        yield source, n_journeys, effect, credit, spend.get(source), cost


@pytest.mark.parametrize("scale", ["spark", "as_if_huge"])
def test_markov_attribution_matches_reference(spark, small_data, scale, request):
    request.getfixturevalue(scale)
    visits, orders, costs = load_typed_logs(spark, small_data)
    logs = (
        visits.drop("line_no").distinct().collect(),
        orders.collect(),
        costs.collect(),
    )
    actual = marketing.journey_attribution(spark, small_data)
    assert_same_rows(actual.collect(), reference_markov_attribution(*logs))


def test_non_converting_source_gets_zero_credit(spark):
    paths = {1: [1, 2], 2: [1, 3, 3], 3: [2, 4]}
    days = [parse_ts(f"2017-01-0{day}") for day in (1, 2, 3)]
    visits = [
        (10 * uid + position, uid, days[position], days[position], "touch", source)
        for uid, sources in paths.items()
        for position, source in enumerate(sources)
    ]
    orders = [(1, days[1], 5.0), (3, days[0], 5.0)]
    costs = [(2, days[0], 8.0), (3, days[0], 1.0)]
    logs = [
        create_small_dataframe(spark, *log)
        for log in zip((visits, orders, costs), LOG_SCHEMAS)
    ]
    actual = collect_by_key(markov_attribution(*logs), "source_id")
    assert actual.pop(3) == (3, 1, 0.0, 0.0, 1.0, None)
    assert_same_rows(
        actual.values(), [(1, 2, 0.5, 2 / 3, None, None), (2, 2, 1.0, 4 / 3, 8.0, 6.0)]
    )

    without_orders = markov_attribution(logs[0], logs[1].limit(0), logs[2])
    assert (
        without_orders.select("credited_buyers", "cost_per_buyer").collect()
        == [(0.0, None)] * 4
    )
    assert markov_attribution(logs[0].limit(0), *logs[1:]).isEmpty()
