"""Generate small synthetic tables with frequent nulls, ties, duplicates and malformed text."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests import support

SKUS = [
    "A",
    "a",
    "B",
    "SKU-2",
    "SKU-10",
    "007",
    "é,ü",
    '24" desk',
    " pad ",
    "NULL",
    "",
    "line\nbreak",
    "🚚",
    "Ａ",
]
SKUS += [f"P{i}" for i in range(10)]
ACCOUNTS = ["AC1", "AC2", "ac1", "0042", "AC5", "AC6", ""]
STORES = ["full", "changed", "both", "closed", "idle", "other_mode", "unknown"]
REFERENCES = ["", "7", "07", "10", "9", "PO 3", "é", *(f"W{i}" for i in range(25))]
TITLES = [
    "Next Day",
    "Economy Next Day",
    "Delivery & Installation",
    "Economy",
    "Highlands and Islands",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"data":{"',
    '{"data":null}',
    '{"data":{}}',
    '{"errors":null}',
    "[]",
    "{}",
    "7",
]


class MessyDataGenerator:
    """Generate a reproducible set of input tables from a seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        messages = [self.message(message_id) for message_id in range(1, 241)]
        variants = [self.variant(variant_id) for variant_id in range(95, 215)]
        responses = [self.response(response_id, messages) for response_id in range(500)]
        stock = [
            support.stock_lot(
                self.product_id(), self.quantity(), self.pick(1, 1, 2, 3, 4, 101)
            )
            for _ in range(150)
        ]
        marks = [
            support.stock_mark(
                self.product_id(), self.maybe(self.moment(1)), self.warehouse_id()
            )
            for _ in range(900)
        ]
        products = [self.product(product_id) for product_id in range(1, 41)]
        feed_rows = [
            (product["product_id"], product["sku"], 1, "UK") for product in products
        ]
        catalogue_feed = support.csv_text(
            [("product_id", "default_code", "potential_qty", "region"), *feed_rows]
        )
        return {
            "master_records": MASTER_RECORDS,
            "storefronts": STOREFRONTS,
            "products": products,
            "warehouse_stock": stock + stock[:10],
            "stock_marks": marks + marks[:50],
            "pricelists": [
                self.pricelist(pricelist_id) for pricelist_id in range(1, 9)
            ],
            "price_cache": [
                self.price_line(line_id)
                for line_id in self.random.sample(range(1000), 400)
            ],
            "partners": [self.partner(partner_id) for partner_id in range(1, 81)],
            "store_variants": variants + variants[:10],
            "inbox_messages": [
                support.message(0, "STOCK", catalogue_feed, store="full"),
                *messages,
            ],
            "api_responses": responses + responses[:30],
            "existing_orders": [
                self.existing_order(order_id) for order_id in range(20)
            ],
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *alternatives, share: float = 0.1):
        return self.pick(*alternatives) if self.random.random() < share else default

    def maybe(self, value):
        return self.mostly(value, None)

    def several(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def moment(self, days: int = 20) -> datetime:
        """Sample a timestamp from a coarse grid spanning a DST transition, to produce ties and boundary values."""
        time_of_day = timedelta(
            hours=self.pick(0, 1, 2, 16),
            minutes=self.pick(0, 10, 20, 30),
            microseconds=self.pick(0, 0, 500),
        )
        return (
            datetime(2024, 3, 31)
            + timedelta(days=self.random.randrange(days))
            + time_of_day
        )

    def product_id(self) -> int:
        return self.mostly(self.random.randint(1, 43), 1, share=0.3)

    def warehouse_id(self) -> int | None:
        return self.pick(1, 1, 2, 3, 4, 5, 101, None)

    def quantity(self) -> Decimal | None:
        return self.maybe(
            Decimal(self.pick("0", "1", "2", "5.5", "-2", "0.75", "-0.5", "12"))
        )

    def sku(self) -> str:
        return self.pick(*SKUS)

    def product(self, product_id: int) -> dict:
        def make_alias() -> dict | None:
            name = self.maybe(self.pick(self.sku(), "WEB-1", "WEB-2"))
            return self.maybe(
                {
                    "partner_ref": self.pick("CHANNEL", "CHANNEL", "AC1", None),
                    "name": name,
                }
            )

        def make_purchase() -> dict | None:
            return self.maybe(
                {"due": self.maybe(self.moment(40)), "qty": self.quantity()}
            )

        aliases = self.mostly([], self.several(make_alias, 3), None, share=0.5)
        return {
            "product_id": product_id,
            "sku": (
                SKUS[product_id - 1]
                if product_id <= len(SKUS)
                else self.sku() if product_id < 39 else None
            ),
            "category": (
                self.maybe(self.pick("chair", "desk")) if product_id < 39 else "lamp"
            ),
            "colour": self.pick("Unlimited", "Red, dark", "", None),
            "published": self.mostly(True, False, None),
            "active": self.mostly(True, False, None),
            "brand": self.pick("Brontavo", "brontavo", "Other", None),
            "classification": self.pick("stocked", "stocked", "manufactured", None),
            "route_id": self.pick(401, None),
            "template": self.maybe(
                {
                    "type": self.mostly("product", "service"),
                    "active": self.mostly(True, False, None),
                }
            ),
            "aliases": aliases and aliases + aliases[: self.pick(0, 1)],
            "purchases": self.maybe(self.several(make_purchase, 5)),
        }

    def pricelist(self, pricelist_id: int) -> dict:
        categories = {4: ["desk", "desk", None], 5: ["chair", "lamp"], 8: None}.get(
            pricelist_id, ["chair", "desk"]
        )
        currency_id = {2: 203, 4: 101}.get(pricelist_id, 201)
        return {
            "pricelist_id": pricelist_id,
            "name": "List",
            "currency_id": currency_id,
            "categories": categories,
        }

    def price_line(self, line_id: int) -> dict:
        pricelist_id = self.pick(1, *range(1, 10))
        price = self.pick("0", "10", "10.5", "9.9999")
        carrier_id = self.pick(101, 102, 103)
        if pricelist_id == 6:
            price = self.maybe(price)
        if pricelist_id == 7:
            carrier_id = self.mostly(carrier_id, None, 104, 105, 201, share=0.3)
        return support.price_line(
            line_id,
            self.random.randint(1, 43),
            price,
            pricelist_id=pricelist_id,
            carrier_id=carrier_id,
        )

    def address(self, *blank_values) -> dict:
        return {
            "name": self.pick("Zoë Lee", "ZOË LEE", *blank_values),
            "company": self.mostly("", "Acme"),
            "street": self.pick("1 Way", "1 Way", "1 way"),
            "zip": self.pick("AB1 2CD", "ab1", "2cd", "XY9", *blank_values),
            "phone": self.pick("0123", *blank_values),
        }

    def partner(self, partner_id: int) -> dict:
        account = {
            "ref": ACCOUNTS[(partner_id - 1) % len(ACCOUNTS)],
            "pricelist_id": {1: 1, 2: 2, 3: 4, 4: 9, 5: None}.get(
                partner_id, self.random.randint(5, 8)
            ),
            "carrier_refs": {1: ["NEXT", None, "NEXT"], 2: None}.get(partner_id, []),
        }
        flags = {
            "type": self.mostly("delivery", "contact", None),
            "is_direct": self.mostly(True, False, None, share=0.6),
        }
        return {
            "partner_id": partner_id,
            **(account if partner_id < 11 else {}),
            **flags,
            **self.address("", None),
        }

    def variant(self, variant_id: int) -> dict:
        row = support.variant(
            variant_id,
            self.mostly(self.pick(*STORES[:3]), *STORES),
            self.maybe(self.sku()),
            None,
        )
        row["item_gid"] = self.mostly(
            row["item_gid"], "bare", "ends/", "gid://shop/InventoryItem/" + "é" * 60
        )
        stock = self.maybe(self.pick(0, 1, 2, -3))
        title = self.maybe('A "title"\r\n')
        return {
            **row,
            "current_stock": stock,
            "title": title,
            "seen_at": self.moment(2),
        }

    def existing_order(self, order_id: int) -> dict:
        reference = self.maybe(self.pick(*REFERENCES))
        return {
            "order_id": order_id,
            "partner_id": self.pick(1, 2, 8),
            "client_order_ref": reference,
            "ordered_at": self.moment(),
        }

    def message(self, message_id: int) -> dict:
        kind = self.mostly(
            self.pick("ORDER", "ORDER", "PAYMENT", "STOCK", "PRICE"),
            "order",
            None,
            share=0.03,
        )
        references = [
            self.pick(*REFERENCES[: self.pick(5, len(REFERENCES))]) for _ in range(3)
        ]
        records = {
            "ORDER": lambda: self.several(
                lambda: self.order_record(self.pick(*references)), 7
            ),
            "PAYMENT": lambda: self.mostly(
                self.several(lambda: self.payment_record(self.pick(*references)), 5),
                [support.payment_record("7")],
            ),
            "STOCK": self.feed_records,
        }.get(kind, list)()
        body = self.mostly(
            support.csv_text(records, self.pick("\n", "\r\n", "\r", "\n\n")),
            None,
            "no table",
            share=0.03,
        )
        external_id = self.mostly(
            f"{self.random.randrange(150):05d}", None, "x1", "1\n", "9" * 19, "9" * 18
        )
        return support.message(
            message_id,
            kind,
            body,
            store=self.mostly(self.pick(*STORES[:3]), None, *STORES, share=0.2),
            backend_id=self.pick(1, 2),
            external_id=(
                self.maybe(self.pick("nobody", *ACCOUNTS))
                if kind == "PRICE"
                else external_id
            ),
            received_at=self.moment(),
        )

    def misshapen(self, record: list) -> list:
        return self.mostly(
            record, record[:-1], record[:1], [*record, "surplus"], share=0.03
        )

    def number(self, *valid_values: str) -> str:
        return self.mostly(
            self.pick(*valid_values),
            "",
            " 1",
            "1e2",
            "+1",
            "1.",
            "1\n",
            "1234567890",
            "NaN",
            share=0.02,
        )

    def order_record(self, reference: str) -> list:
        address = self.address("")
        valid_dates = ["2024-05-04T10:00:00+00:00", "2024-01-01T00:00:00+00:00"]
        invalid_dates = [
            "2024-02-30T00:00:00+00:00",
            "2024-05-04T24:00:00+00:00",
            "2024-05-04T10:00:00+01:00",
            "soon",
        ]
        record = support.order_record(
            reference,
            account=self.mostly(self.pick(*ACCOUNTS), "nobody", share=0.05),
            sku=self.mostly(
                self.pick("A", "B", self.sku()),
                "WEB-1",
                "sku_2",
                "P",
                "P11",
                "ZZZZ",
                "--",
                share=0.04,
            ),
            quantity=self.number("1", "2", "5.9", "-1", "0", "0.0005"),
            price=self.number("10", "10.5", "0", "9.99995"),
            commitment_date=self.mostly(
                self.mostly("", *valid_dates, share=0.3), *invalid_dates, share=0.05
            ),
            shipping_title=self.mostly(
                self.pick(*TITLES), "NextDay", "next day", "", share=0.05
            ),
            shipping_price=self.number("5", "0.005"),
            delivery_instructions=self.pick("", "NA", 'Say "hi",\r\n\r\nthen wait '),
            contact=address["name"],
            postcode=address["zip"],
            **{name: address[name] for name in ("company", "street", "phone")},
        )
        return self.misshapen(record)

    def payment_record(self, reference: str) -> list:
        record = support.payment_record(
            reference,
            account=self.mostly(self.pick(*ACCOUNTS[:4]), "nobody", ""),
            quantity=self.number("1", "2"),
            price=self.number("10", "10.005"),
            total_price=self.number("15", "15.01", "25"),
            shipping_price=self.number("5"),
            currency=self.pick("GBP", "EUR", "gbp"),
            confirmed=self.pick("true", "TRUE", "true ", "false"),
            payment_status=self.pick("paid", "Paid", "pending"),
        )
        return self.misshapen(record)

    def feed_records(self) -> list[list]:
        invalid_dates = [
            "",
            "2024-02-30 00:00:00",
            "2024-03-01T00:00:00",
            "2024-03-01 00:00:00.1234567",
        ]
        factories = {
            "product_id": self.product_id,
            "potential_qty": lambda: self.mostly(
                self.pick("0", "1", "1.9", "2", "-3.9"),
                "",
                " 2 ",
                "1E+2",
                ".5",
                "+1.",
                "NaN",
                "1e12",
                "n/a",
                share=0.2,
            ),
            "default_code": lambda: self.pick(
                "A", self.sku(), self.mostly(self.sku(), "WEB-1", "ZZZZ", share=0.3)
            ),
            "region": lambda: "UK",
            "date_added": lambda: self.mostly(self.moment(), *invalid_dates),
            "colour": lambda: self.pick("Unlimited", "Red"),
            "warehouse_id": lambda: 1,
        }
        header = self.mostly(
            self.random.sample(list(factories), 7),
            self.random.choices(list(factories), k=7),
        )
        return [
            header,
            *self.several(
                lambda: self.misshapen([factories[name]() for name in header]), 15
            ),
        ]

    def response(self, response_id: int, messages: list[dict]) -> dict:
        kind = self.pick(
            "variant_lookup", "company_lookup", "stock_write", "price_write"
        )
        message_type = "PRICE" if kind in ("company_lookup", "price_write") else "STOCK"
        request_key, data = getattr(self, kind)()
        body = json.dumps(
            {
                "data": data,
                **self.mostly({}, {"errors": None}, {"errors": []}, {"Errors": 1}),
            }
        )
        return support.response(
            response_id,
            kind,
            request_key,
            self.mostly(
                body,
                body[:-1],
                body + " x",
                body.replace('"', "'"),
                f"[{body}]",
                *MALFORMED_BODIES,
                share=0.2,
            ),
            store=self.pick(*STORES[:2]),
            message_id=self.pick(
                *(row["message_id"] for row in messages if row["type"] == message_type)
            ),
            request=self.maybe("{ query, text }"),
            called_at=self.moment(2),
            status_code=self.mostly(200, None, 429, 500, share=0.2),
        )

    def edges(self, make_node) -> dict | None:
        return self.maybe(
            {
                "edges": self.maybe(
                    self.several(
                        lambda: self.maybe({"node": self.maybe(make_node())}), 3
                    )
                )
            }
        )

    def user_errors(self) -> list | None:
        return self.mostly(
            [],
            None,
            [{"message": "Refused"}, {"message": "Also"}],
            [{"field": ["x"]}],
            share=0.2,
        )

    def variant_lookup(self) -> tuple[str, dict]:
        def make_node() -> dict:
            return {
                "id": self.maybe(
                    f"gid://shop/ProductVariant/{self.random.randint(85, 105)}"
                ),
                "sku": self.maybe(self.sku()),
                "inventoryItem": self.maybe(
                    {
                        "id": "item",
                        "inventoryLevel": self.maybe({"available": self.pick(0, 4)}),
                    }
                ),
                "product": self.maybe({"id": "product", "title": "Chair"}),
            }

        return self.sku(), {"productVariants": self.edges(make_node)}

    def company_lookup(self) -> tuple[str, dict]:
        def make_node() -> dict:
            return {
                "id": self.maybe(f"gid://shop/Company/{self.random.randrange(99)}"),
                "externalId": self.maybe("AC1"),
            }

        return self.pick("nobody", *ACCOUNTS[:-1]), {"companies": self.edges(make_node)}

    def stock_write(self) -> tuple[str, dict]:
        result = self.maybe({"userErrors": self.user_errors()})
        return self.mostly("0", "1", "00"), {
            "inventoryBulkAdjustQuantityAtLocation": result
        }

    def price_write(self) -> tuple[str, dict]:
        chunk = {
            self.sku(): {self.pick("NEXT", "ECON"): self.pick(10, 10.5, 9.99985, None)}
            for _ in range(4)
        }
        metafields = self.maybe(
            self.several(
                lambda: {"value": self.mostly(json.dumps(chunk), None, '{"A":')}, 3
            )
        )
        request_key = self.pick(
            "pricing_0",
            "pricing_1",
            "pricing_01",
            "pricing_master",
            "pricing_1234567890",
        )
        return request_key, {
            "metafieldsSet": self.maybe(
                {"metafields": metafields, "userErrors": self.user_errors()}
            )
        }


MASTER_RECORDS = [
    support.master_record(1, "warehouse", region="UK", for_orders=True),
    support.master_record(2, "warehouse", region="UK", for_orders=False),
    support.master_record(3, "warehouse", region="IRE"),
    support.master_record(4, "warehouse", for_orders=True),
    support.master_record(5, "warehouse", region="GER"),
    support.master_record(101, "carrier", ref="NEXT", region="UK", for_orders=True),
    support.master_record(102, "carrier", ref="ECON"),
    support.master_record(103, "carrier", ref="ECON"),
    support.master_record(104, "carrier", ref=""),
    support.master_record(105, "carrier"),
    support.master_record(201, "currency", "GBP", symbol="£", ref="NEXT"),
    support.master_record(202, "currency", "EUR", symbol="€"),
    support.master_record(203, "currency", "EUR"),
    support.master_record(301, "message_route", "Feed full", backend_id=2),
    support.master_record(302, "message_route", "Feed full", backend_id=1),
    support.master_record(303, "message_route", "Feed full", backend_id=1),
    support.master_record(304, "message_route", "feed changed", backend_id=1),
    support.master_record(402, "stock_route", "Ship from maker"),
    support.master_record(403, "stock_route", "Ship from maker"),
]

STOREFRONTS = [
    support.storefront("full", "full", customer_ref=None),
    support.storefront("changed", "changed", regions=["UK", "UK", None]),
    support.storefront(
        "both", "changed", regions=["IRE", "UK"], customer_ref="0042", backend_id=2
    ),
    support.storefront("closed", "changed", regions=["IRE"], customer_ref="nobody"),
    support.storefront("idle", "full", regions=[]),
    support.storefront("other_mode", "manual"),
]
