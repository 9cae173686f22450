"""Compare the generic operators with brute-force implementations on skewed data."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations

import pytest

from orderloom.operators import budget, ids, ordered
from orderloom.operators.baskets import frequent_pairs
from orderloom.operators.budget import draw_down
from orderloom.operators.components import connected_components
from orderloom.operators.ids import MAX_ID, Positions, with_new_ids
from orderloom.operators.lists import sorted_list_agg
from orderloom.operators.merge import upsert
from orderloom.operators.ranking import lower_medians, nth_highest, with_rank
from orderloom.operators.similarity import find_similar_pairs
from orderloom.operators.time_range import min_in_range
from tests.support.rows import values


@pytest.fixture
def rng():
    return random.Random(7)


def skewed_key(rng, num_keys=30):
    return 3 if rng.random() < 0.6 else rng.randrange(num_keys)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_aggregates_match_sequential_scan(scattered, rng, by):
    rows = [
        (skewed_key(rng) or None, pos, rng.choice([None, None, rng.randint(-50, 50)]))
        for pos in range(400)
    ]
    values_by_key, expected = defaultdict(list), []
    for key, pos, value in rows:
        prior = values_by_key[key if by else "all"]
        non_null = [x for x in prior if x is not None]
        expected.append(
            (
                pos,
                len(prior),
                sum(non_null),
                non_null[-1] if non_null else None,
                min(non_null, default=None),
            )
        )
        prior.append(value)

    rng.shuffle(rows)
    result = ordered.with_running_aggregates(
        scattered.createDataFrame(rows, "key int, place int, value int"),
        by=by,
        order=["place"],
        count=ordered.count_preceding(),
        total=ordered.total_before("value"),
        last=ordered.last_preceding("value"),
        least=ordered.min_preceding("value"),
    )
    assert values(result, "place", "count", "total", "last", "least") == expected


@pytest.mark.parametrize("dense", [False, True])
def test_ranks(scattered, rng, dense):
    rows = [(skewed_key(rng, 5), rng.randrange(20)) for _ in range(200)]
    candidates = set(rows) if dense else rows
    expected = [
        (key, value, 1 + sum(k == key and v > value for k, v in candidates))
        for key, value in rows
    ]
    ranked = with_rank(
        scattered.createDataFrame(rows, "key int, value int"),
        "value",
        "rank",
        by=["key"],
        dense=dense,
    )
    assert values(ranked) == sorted(expected)


def test_nth_highest_counts_ties_once(spark):
    df = spark.createDataFrame([(9,), (9,), (4,), (1,)], "x int")
    assert [values(nth_highest(df, "x", n), "x") for n in (1, 2, 4)] == [[9], [4], []]


def test_lower_medians(scattered, rng):
    groups = defaultdict(list)
    for _ in range(300):
        groups[skewed_key(rng)].append(rng.randrange(60))
    histogram = [
        (key, *value_count)
        for key, group in groups.items()
        for value_count in Counter(group).items()
    ]
    medians = lower_medians(
        scattered.createDataFrame(histogram, "key int, x int, n int"), ["key"], "x", "n"
    )
    assert values(medians) == sorted(
        (key, sorted(group)[(len(group) - 1) // 2], len(group))
        for key, group in groups.items()
    )


def test_sorted_list_agg_keeps_duplicates_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "B"), (1, "b"), (1, None), (2, None), (3, ""), (3, "")],
        "key int, x string",
    )
    assert values(sorted_list_agg(df, ["key"], "x", "all")) == [
        (1, "B|b|b"),
        (2, None),
        (3, "|"),
    ]


def test_upsert_overwrites_with_nulls_and_keeps_ids(spark):
    target = spark.createDataFrame(
        [(1, "a", "old"), (2, "a", "older"), (3, "b", "kept")],
        "id int, key string, x string",
    )
    source = spark.createDataFrame([(8, "a", None), (9, "c", "new")], target.schema)
    assert values(upsert(target, source, ["key"], keep=["id"])) == [
        (1, "a", None),
        (2, "a", None),
        (3, "b", "kept"),
        (9, "c", "new"),
    ]


@pytest.mark.parametrize("places", [[-7, 0, 12], [-MAX_ID - 1, 0, MAX_ID]])
def test_new_ids_are_unique_and_independent_of_partitioning(spark, places):
    df = spark.createDataFrame([(pos,) for pos in places], "place long")
    positions = Positions.measure(df, "place")
    assigned = values(with_new_ids(df, positions, id=100))
    assert len({new_id for _, new_id in assigned if new_id > 100}) == len(places)
    assert values(with_new_ids(df.repartition(2), positions, id=100)) == assigned


@pytest.mark.parametrize("listed_blocks", [1, ids.MAX_LISTED_BLOCKS])
def test_outlier_position_uses_one_id_without_shifting_others(
    spark, monkeypatch, listed_blocks
):
    monkeypatch.setattr(ids, "MAX_LISTED_BLOCKS", listed_blocks)
    df = spark.sql(
        f"SELECT explode(array(5, 7, 10, {10**15}, {10**15 + 2}, {MAX_ID})) AS place"
    )
    assert values(with_new_ids(df, Positions.measure(df, "place"), id=100), "id") == [
        101,
        103,
        106,
        107,
        109,
        110,
    ]


def test_id_overflow_raises(spark):
    with pytest.raises(OverflowError):
        with_new_ids(
            spark.range(3), Positions.measure(spark.range(3), "id"), new_id=MAX_ID - 2
        )


@pytest.mark.parametrize("total", ["-20", "300.50", "9999999999999999.99"])
@pytest.mark.parametrize("lowest_amount", [0, -3000])
def test_draw_down_matches_sequential_scan(scattered, rng, total, lowest_amount):
    rows = [
        (
            skewed_key(rng, 8),
            seq,
            Decimal(rng.randint(lowest_amount, 9000)) / 100,
            Decimal(total),
        )
        for seq in range(500)
    ]
    balances = defaultdict(lambda: Decimal(total))
    expected = []
    for account, seq, amount, _ in rows:
        approved = amount <= 0 or amount <= balances[account]
        balances[account] -= amount * approved
        expected.append((seq, approved, balances[account]))

    charges = scattered.createDataFrame(
        rows, "account long, turn int, amount decimal(18,2), budget decimal(18,2)"
    )
    assert (
        values(
            draw_down(charges, "account", ["turn"], "amount", "budget"),
            "turn",
            "approved",
            "budget_left",
        )
        == expected
    )


def test_draw_down_is_correct_when_balance_estimates_do_not_converge(spark, rng):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    amounts = [rng.randint(-400, 900) for _ in range(1200)]
    expected = list(
        accumulate(
            amounts,
            lambda acc, amount: acc - amount if amount <= acc else acc,
            initial=500,
        )
    )
    charges = session.createDataFrame(
        enumerate(amounts), "turn int, amount int"
    ).selectExpr("*", "1L AS a", "500 AS b")
    result = draw_down(charges, "a", ["turn"], "amount", "b")
    assert values(result, "turn", "budget_left") == list(enumerate(expected[1:]))


def test_rows_before_first_rejection_per_account_skip_python_processing(
    spark, monkeypatch
):
    python_rows = []
    original_fn = budget._decide_in_turn

    def spy(df, *args):
        python_rows.extend(values(df, "account", "turn"))
        return original_fn(df, *args)

    monkeypatch.setattr(budget, "_decide_in_turn", spy)
    charges = spark.range(10).selectExpr(
        "id % 2 AS account", "id AS turn", "10 AS amount", "50 - id % 2 * 20 AS total"
    )
    result = draw_down(charges, "account", ["turn"], "amount", "total")
    assert (
        python_rows
        == values(result.filter("NOT approved"), "account", "turn")
        == [(1, 7), (1, 9)]
    )


def test_connected_components_of_long_chain_star_and_cycle(spark, rng):
    chain = rng.sample(range(1000, 9000), 1500)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(100)),
        (-1, -2),
        (-2, -1),
        (-9, -9),
    ]
    components = defaultdict(set)
    for node, component_id in values(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        components[component_id].add(node)
    assert sorted(components.values(), key=len) == [
        {-1, -2},
        set(range(100)),
        set(chain),
    ]


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def test_similar_pairs_match_brute_force(scattered, rng):
    texts = ["".join(rng.choices("AAB𠮷", k=rng.randint(1, 8))) for _ in range(150)] + [
        "AABAABAA"
    ] * 80
    expected = [
        (a, b, distance)
        for (a, x), (b, y) in combinations(enumerate(texts), 2)
        if (distance := edit_distance(x, y)) <= 2
    ]
    assert (
        values(
            find_similar_pairs(
                scattered.createDataFrame(enumerate(texts), "id long, text string")
            )
        )
        == expected
    )


@pytest.mark.parametrize("min_share", [Fraction(0), Fraction(1, 20), Fraction(1, 3)])
def test_frequent_pairs_match_brute_force(scattered, rng, min_share):
    baskets = [
        set(range(40)),
        set(range(30)),
        *({0, 1, skewed_key(rng), rng.randrange(40)} for _ in range(298)),
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pairs = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pairs.items()
        if n >= max(2, min_share * len(baskets))
    ]

    df = scattered.createDataFrame(
        [(key, item) for key, basket in enumerate(baskets, -1) for item in basket] * 2,
        "basket long, item int",
    )
    assert values(frequent_pairs(df, min_share).drop("lift")) == sorted(expected)


def test_min_in_range_matches_brute_force(scattered, rng):
    def make_timestamped_rows(count):
        return [
            (index, skewed_key(rng) or None, rng.choice([None, *range(-60, 60)]))
            for index in range(count)
        ]

    rows = make_timestamped_rows(300)
    events = make_timestamped_rows(120)
    expected = [
        (
            row_id,
            min(
                (
                    event_id
                    for event_id, event_key, event_time in events
                    if None not in (key, time, event_time)
                    and event_key == key
                    and -9 <= event_time - time <= 2
                ),
                default=None,
            ),
        )
        for row_id, key, time in rows
    ]
    result = min_in_range(
        scattered.createDataFrame(rows, "id long, key int, time long"),
        scattered.createDataFrame(events, "event long, key int, time long"),
        before=9,
        after=2,
    )
    assert values(result, "id", "event") == expected
