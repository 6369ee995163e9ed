from __future__ import annotations

import random
import string
from unittest import mock

import pytest

from tests import brute_force
from tests.support import order_message, order_record, product, values
from tradeloom.operators import address_matching, joins
from tradeloom.operators.address_matching import near_duplicate_addresses
from tradeloom.queries import matching
from tradeloom.sources.tables import Tables


def address(partner_id: int, **columns) -> dict:
    return {"partner_id": partner_id, "type": "delivery", **columns}


# Names, phone numbers and emails are synthetic test data.
EDGE_CASE_ADDRESSES = [
    address(1, phone="01 23"),
    address(2, phone="(0123)", email="Zoë@mail.example"),
    address(3, email="ZOË@mail.example", name="A B", zip="C"),
    address(4, name="ab", zip=" c"),
    address(5, name="a", zip="bc"),
    address(6, phone="000", email="", name="x", zip=" "),
    address(7, phone="000", email="", name="x", zip=" "),
    address(8, phone="0123", type="invoice", name="abc"),
    address(9),
    address(10, name="🚚🚚🚚"),
    address(11, name="🚚🚚🚚🚚"),
]
EDGE_CASE_PRODUCTS = [
    product(1, "A", aliases=[{"name": "B"}, {"name": "B"}, None]),
    product(2, "B"),
    product(3, None, aliases=[{"name": "A"}, {"name": None}]),
    product(4, "a"),
    product(5, "NULL", aliases=[{"name": ""}]),
    product(6, "NULL", aliases=[]),
]


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, spark, folder, data_root) -> Tables:
    if request.param == "odd":
        return Tables(
            spark,
            folder.add(partners=EDGE_CASE_ADDRESSES, products=EDGE_CASE_PRODUCTS).path,
        )
    return Tables(spark, data_root / request.param)


def test_address_clusters(spark, tables):
    expected = brute_force.address_clusters(tables.partners.toArrow().to_pylist())
    assert values(matching.address_clusters(spark, tables.folder)) == expected


def test_identity_groups(spark, tables):
    expected = brute_force.identity_groups(tables.products.toArrow().to_pylist())
    assert values(matching.sku_identity_groups(spark, tables.folder)) == expected


def assert_finds_similar(actual: list[tuple], partners) -> None:
    expected = {
        (*pair, similarity)
        for pair, similarity in brute_force.similar_addresses(
            partners.toArrow().to_pylist()
        ).items()
    }
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert {row for row in expected if row[2] == 1} <= set(actual)
    assert len(actual) >= 0.99 * len(expected) > 0


def test_near_duplicates(spark, tables):
    assert_finds_similar(
        values(matching.near_duplicate_addresses(spark, tables.folder)), tables.partners
    )


def test_band_table_size_is_not_underestimated_for_broadcast(spark, folder):
    rng = random.Random(3)
    names = ["".join(rng.choices(string.ascii_lowercase, k=20)) for _ in range(500)]
    partners = [
        address(partner_id, name=name)
        for partner_id, name in enumerate([*names, names[0] + "x"])
    ]
    with mock.patch.object(
        address_matching, "lookup", wraps=joins.lookup
    ) as lookup_spy:
        pairs_df = matching.near_duplicate_addresses(
            spark, folder.add(partners=partners).path
        )
    assert values(pairs_df) == [(0, 500, 18 / 19)]
    [bands_df] = [
        call.args[0] for call in lookup_spy.call_args_list if call.args[2] == ["bucket"]
    ]
    assert joins.estimate_size_bytes(bands_df) >= 8 * bands_df.count()


def test_splitting_skewed_buckets_preserves_all_pairs(spark, folder):
    rng = random.Random(2)
    names = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(150)]
    tenants = [*names, *(name[:-1] for name in names[:60]), *names[:5]]
    tenants += [f"Guest {number}" for number in range(7, 30_000, 130)] + ["", "Guest"]
    street = "Block Seventeen, Quorwick Business Park"
    rows = [
        address(partner_id, name=name, street=street, zip="QW1 9ZZ")
        for partner_id, name in enumerate(tenants)
    ]
    partners = Tables(spark, folder.add(partners=rows).path).partners
    split_pairs = values(near_duplicate_addresses(partners, crowd=2))
    assert split_pairs == values(near_duplicate_addresses(partners, crowd=1000))
    assert_finds_similar(split_pairs, partners)


def test_sku_suggestions_use_first_matching_rule(spark, folder):
    catalogue = [
        product(1, "AB-12"),
        product(2, "ab12"),
        product(3, "AB13", aliases=[{"name": "ab 12"}, {"name": "ab 12"}]),
        product(4, "X"),
        product(5, "--"),
    ]
    expected = {
        "ab 12": ("alias", 1, 3),
        "Ab.12": ("spelling", 2, 1),
        "AB1": ("one_edit", 3, 1),
        "AB133": ("one_edit", 1, 3),
        "B13": ("one_edit", 1, 3),
        "Y": ("one_edit", 1, 4),
        "BA12": ("none", 0, None),
        "?": ("none", 0, None),
        "Z" * 200_000: ("none", 0, None),
    }
    folder.add(
        products=catalogue,
        inbox_messages=[
            order_message(1, *(order_record("R", sku=sku) for sku in [*expected, "X"]))
        ],
    )
    actual = values(matching.suggest_unknown_skus(spark, folder.path))
    assert {sku: tuple(suggestion) for sku, _, *suggestion in actual} == expected
