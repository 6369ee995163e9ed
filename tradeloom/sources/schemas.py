"""Declared schemas of the input tables, and the layouts of the CSV messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tradeloom.functions.numbers import MONEY_TYPE, QUANTITY_TYPE

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()
_QUANTITY = DecimalType(18, 3)
_MONEY = DecimalType(18, 4)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    "master_records": _struct(
        record_id=_LONG,
        kind=_TEXT,
        name=_TEXT,
        region=_TEXT,
        for_orders=_FLAG,
        ref=_TEXT,
        symbol=_TEXT,
        backend_id=_LONG,
    ),
    "storefronts": _struct(
        store=_TEXT,
        feed=_TEXT,
        sync_mode=_TEXT,
        regions=ArrayType(_TEXT),
        location_ref=_TEXT,
        customer_ref=_TEXT,
        backend_id=_LONG,
    ),
    "products": _struct(
        product_id=_LONG,
        sku=_TEXT,
        category=_TEXT,
        colour=_TEXT,
        published=_FLAG,
        active=_FLAG,
        brand=_TEXT,
        classification=_TEXT,
        route_id=_LONG,
        template=_struct(name=_TEXT, type=_TEXT, active=_FLAG),
        aliases=ArrayType(_struct(partner_ref=_TEXT, name=_TEXT)),
        purchases=ArrayType(_struct(due=_TIME, qty=_QUANTITY)),
    ),
    "warehouse_stock": _struct(
        product_id=_LONG, warehouse_id=_LONG, potential_qty=_QUANTITY
    ),
    "stock_marks": _struct(product_id=_LONG, warehouse_id=_LONG, date_added=_TIME),
    "pricelists": _struct(
        pricelist_id=_LONG, name=_TEXT, currency_id=_LONG, categories=ArrayType(_TEXT)
    ),
    "price_cache": _struct(
        line_id=_LONG,
        pricelist_id=_LONG,
        product_id=_LONG,
        carrier_id=_LONG,
        fixed_price=_MONEY,
    ),
    "partners": _struct(
        partner_id=_LONG,
        ref=_TEXT,
        pricelist_id=_LONG,
        carrier_refs=ArrayType(_TEXT),
        type=_TEXT,
        is_direct=_FLAG,
        name=_TEXT,
        company=_TEXT,
        street=_TEXT,
        street2=_TEXT,
        city=_TEXT,
        state=_TEXT,
        zip=_TEXT,
        country=_TEXT,
        phone=_TEXT,
        mobile=_TEXT,
        email=_TEXT,
    ),
    "store_variants": _struct(
        variant_gid=_TEXT,
        store=_TEXT,
        sku=_TEXT,
        item_gid=_TEXT,
        product_gid=_TEXT,
        title=_TEXT,
        current_stock=_LONG,
        seen_at=_TIME,
    ),
    "inbox_messages": _struct(
        message_id=_LONG,
        type=_TEXT,
        store=_TEXT,
        backend_id=_LONG,
        external_id=_TEXT,
        received_at=_TIME,
        body=_TEXT,
    ),
    "api_responses": _struct(
        response_id=_LONG,
        kind=_TEXT,
        store=_TEXT,
        message_id=_LONG,
        request_key=_TEXT,
        request=_TEXT,
        called_at=_TIME,
        status_code=_INT,
        body=_TEXT,
    ),
    "existing_orders": _struct(
        order_id=_LONG,
        partner_id=_LONG,
        client_order_ref=_TEXT,
        ordered_at=_TIME,
        carrier_id=_LONG,
        country=_TEXT,
        line_count=_INT,
        amount_total=_MONEY,
        commitment_date=_TIME,
        delivered_at=_TIME,
    ),
}


@dataclass(frozen=True)
class CsvLayout:
    """The layout of a headerless CSV message.

    ``cells`` lists the field names, ``numbers`` maps numeric fields to their types, and ``reference`` names the
    field that identifies the order.
    """

    message_type: str
    cells: list[str]
    numbers: dict[str, str]
    reference: str


# The fields of order and payment records, in CSV column order.
ORDER_LAYOUT = CsvLayout(
    message_type="ORDER",
    cells=(
        "client_order_ref account sku customer_product_id description quantity price customer_ref contact company "
        "street street2 city state postcode country phone mobile commitment_date shipping_code shipping_title "
        "shipping_price email delivery_instructions"
    ).split(),
    numbers={
        "quantity": QUANTITY_TYPE,
        "price": MONEY_TYPE,
        "shipping_price": MONEY_TYPE,
    },
    reference="client_order_ref",
)
PAYMENT_LAYOUT = CsvLayout(
    message_type="PAYMENT",
    cells=(
        "id order_number account customer_email billing_name billing_address billing_city billing_country "
        "billing_zip line_item_name sku quantity price total_price subtotal_price shipping_price tax currency "
        "created_at confirmed payment_status"
    ).split(),
    numbers={
        "quantity": QUANTITY_TYPE,
        "price": MONEY_TYPE,
        "total_price": MONEY_TYPE,
        "subtotal_price": MONEY_TYPE,
        "shipping_price": MONEY_TYPE,
        "tax": MONEY_TYPE,
    },
    reference="order_number",
)

# The header columns of a stock feed, in output order.
STOCK_FEED_COLUMNS = [
    "product_id",
    "potential_qty",
    "default_code",
    "region",
    "date_added",
    "colour",
]
