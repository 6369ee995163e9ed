"""Business settings for the flows. Every job takes a settings object; the defaults suit a single wholesaler."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from datetime import date, time


def _require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


@dataclass(frozen=True)
class FeedSettings:
    """Stock feed settings.

    ``row_limit`` is the maximum number of rows per message. Aliases for ``channel_ref`` override a product's own code.
    """

    row_limit: int = 1000
    channel_ref: str = "CHANNEL"

    def __post_init__(self) -> None:
        _require_positive(row_limit=self.row_limit)


@dataclass(frozen=True)
class SyncSettings:
    """Stock sync settings.

    ``batch_size`` is the maximum number of adjustments per payload. ``platform`` is the host part of storefront IDs.
    For changed-only stores, feed rows whose colour is ``zero_stock_colour`` have a target stock of zero.
    ``keep_repeats`` disables SKU deduplication in a batch sync, so every row sends a delta and the deltas accumulate.
    """

    batch_size: int = 100
    zero_stock_colour: str = "Unlimited"
    platform: str = "shop"
    keep_repeats: bool = False

    def __post_init__(self) -> None:
        _require_positive(batch_size=self.batch_size)


@dataclass(frozen=True)
class PriceSettings:
    """Price publication settings.

    ``chunk_size`` is the maximum number of SKUs per price document. Document keys start with ``key_prefix``.
    If ``required_pricelist`` is set, requests are rejected unless a price list with that name exists.
    """

    chunk_size: int = 400
    key_prefix: str = "pricing"
    namespace: str = "custom"
    required_pricelist: str | None = None

    def __post_init__(self) -> None:
        _require_positive(chunk_size=self.chunk_size)


@dataclass(frozen=True)
class ShippingRule:
    """Maps shipping titles containing ``text`` to ``carrier_ref`` and a lead time of ``lead_days`` weekdays."""

    text: str
    carrier_ref: str
    lead_days: int


# Rules for storefront shipping titles, in priority order. The trailing space in "Next " is intentional.
DEFAULT_SHIPPING_RULES = (
    ShippingRule("Next ", "NEXT", 1),
    ShippingRule("Delivery & Installation", "INST", 11),
    ShippingRule("Economy", "ECON", 7),
    ShippingRule("Highlands and Islands", "ECON", 7),
)


@dataclass(frozen=True)
class BrandOverride:
    """A brand-specific shipping route, with lead times that override the carrier's."""

    brand: str = "Brontavo"
    route_name: str = "Ship from maker"
    manufactured_days: int = 10
    other_days: int = 5


@dataclass(frozen=True)
class OrderSettings:
    """Order import settings. Orders received after ``cutoff`` start a day later; ``origin`` labels created orders."""

    cutoff: time = time(16, 30)
    shipping_rules: tuple[ShippingRule, ...] = DEFAULT_SHIPPING_RULES
    override: BrandOverride = BrandOverride()
    origin: str = "Web Order"


@dataclass(frozen=True)
class PaymentSettings:
    """Payment import settings. Payments are posted to the ledger account ``destination_account``."""

    destination_account: int = 91


@dataclass(frozen=True)
class ModelSettings:
    """Training cutoffs and forecast horizon for the models.

    Late deliveries are scored from ``score_from``. Demand is forecast for ``weeks`` weeks from ``first_week``.
    """

    score_from: date = date(2024, 4, 1)
    first_week: date = date(2024, 6, 3)
    weeks: int = 4

    def __post_init__(self) -> None:
        _require_positive(weeks=self.weeks)
        if self.first_week.weekday() != 0:
            raise ValueError(f"first_week must be a Monday, not {self.first_week}")


@dataclass(frozen=True)
class Settings:
    """Combined settings for all flows."""

    feed: FeedSettings = FeedSettings()
    sync: SyncSettings = SyncSettings()
    prices: PriceSettings = PriceSettings()
    orders: OrderSettings = OrderSettings()
    payments: PaymentSettings = PaymentSettings()
    models: ModelSettings = ModelSettings()

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse JSON nested like the settings classes. Omitted keys use their defaults; unknown keys raise an error."""
        sections = json.loads(text, object_hook=_decode)
        defaults = cls()
        unknown_keys = sections.keys() - vars(defaults).keys()
        if unknown_keys:
            raise TypeError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
        return cls(
            **{
                name: replace(getattr(defaults, name), **values)
                for name, values in sections.items()
            }
        )


def _decode(values: dict) -> dict:
    decoders = {
        "cutoff": time.fromisoformat,
        "score_from": date.fromisoformat,
        "first_week": date.fromisoformat,
        "shipping_rules": lambda rules: tuple(ShippingRule(**rule) for rule in rules),
        "override": lambda override: BrandOverride(**override),
    }
    return {
        name: decoders[name](value) if name in decoders else value
        for name, value in values.items()
    }
