"""Tests that graph traversals over symbols or assets visit every reachable node."""

import random
from decimal import Decimal
from itertools import groupby, pairwise

import pytest

from tests.support import (
    assert_same_rows,
    append_input_file,
    records,
    run_sql,
    table,
    trade,
    collect_sorted_tuples,
)
from tickloom.channels import TRADE
from tickloom.operators.graph import find_component_roots
from tickloom.plans import cross_market

DAILY_PRICES = """
SELECT event_ts::DATE AS day, symbol, base_asset, quote_asset,
    sum(price::DOUBLE * qty::DOUBLE) / sum(qty::DOUBLE) AS price
FROM trades_raw JOIN symbols USING (symbol)
WHERE price > 0 AND qty > 0 AND base_asset IS NOT NULL AND quote_asset IS NOT NULL
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2
"""


@pytest.mark.side_by_side
def test_connected_components_of_long_chains_and_cycles(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        ("a", *pair) for pair in [*pairwise(chain), (500, 501), (501, 500), (600, 600)]
    ]
    edges += [("b", *pair) for pair in pairwise([7, 9, 8, 7])]
    rows = [dict(zip(("scope", "x", "y"), edge)) for edge in edges]
    roots_df = find_component_roots(
        table(spark, "scope string, x int, y int", rows), ["scope"], ["x", "y"]
    )
    assert collect_sorted_tuples(roots_df) == [
        *(("a", node, 0) for node in range(1, 300)),
        ("a", 501, 500),
        ("b", 8, 7),
        ("b", 9, 7),
    ]


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory) -> str:
    """Write a chain of 12 assets from USDT with alternating quote directions, plus a self-loop."""
    pairs = [
        pair[:: (-1) ** n] for n, pair in enumerate(pairwise(["USDT", *"ABCDEFGHIJKL"]))
    ]
    symbols = [
        {
            "symbol": base_asset + quote_asset,
            "base_asset": base_asset,
            "quote_asset": quote_asset,
        }
        for base_asset, quote_asset in [*pairs, ("A", "A")]
    ]
    input_dir = tmp_path_factory.mktemp("chain")
    append_input_file(input_dir, "symbols", symbols)
    append_input_file(
        input_dir,
        TRADE.table,
        [
            trade(n, 0, Decimal(n + 2), symbol=row["symbol"])
            for n, row in enumerate(symbols)
        ],
    )
    return str(input_dir)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "chain_dir"])
def test_conversion_routes_match_breadth_first_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for day, rows in groupby(
        run_sql(data_dir, DAILY_PRICES).to_pylist(), lambda row: row["day"]
    ):
        pairs, usdt_values = list(rows), {"USDT": 1.0}
        for hops in range(1, len(pairs) + 1):
            prev_values = dict(usdt_values)
            for pair in pairs:
                base_asset = pair["base_asset"]
                quote_asset = pair["quote_asset"]
                price = pair["price"]
                for src, dst, rate in (
                    (quote_asset, base_asset, price),
                    (base_asset, quote_asset, 1 / price),
                ):
                    if src in prev_values and dst not in usdt_values:
                        usdt_values[dst] = prev_values[src] * rate
                        route = {
                            "hops": hops,
                            "via": pair["symbol"],
                            "value": usdt_values[dst],
                        }
                        expected.append({"day": day, "asset": dst} | route)
    assert_same_rows(
        records(cross_market.asset_conversion_routes(spark, data_dir)), expected
    )
