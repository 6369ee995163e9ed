"""Pure Python reference implementations for results that can't be expressed in SQL."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterable


def connected_components(
    nodes: Iterable[int], links: Iterable[tuple[int, object]]
) -> dict[int, int]:
    """Map each node to the lowest node ID in its connected component, using flood fill."""
    nodes_by_key = defaultdict(set)
    keys_by_node = defaultdict(set)
    for node, key in links:
        nodes_by_key[key].add(node)
        keys_by_node[node].add(key)
    labels: dict[int, int] = {}
    for start_node in sorted(nodes):
        frontier = [start_node]
        while frontier:
            node = frontier.pop()
            if node not in labels:
                labels[node] = start_node
                frontier.extend(
                    neighbor
                    for key in keys_by_node[node]
                    for neighbor in nodes_by_key.pop(key, ())
                )
    return labels


def simulate_queue_drain(
    rows: list[tuple[int, str]], limit: int
) -> dict[tuple[int, str], tuple[int, int]]:
    """Return the run number and sent row count per product and region. Rows must be in feed order."""
    result = {}
    for run_no in itertools.count(1):
        if not rows:
            return result
        sent_counts = Counter(rows[:limit])
        result.update({key: (run_no, count) for key, count in sent_counts.items()})
        rows = [row for row in rows if row not in sent_counts]


def address_clusters(partners: list[dict]) -> list[tuple[int, int, int]]:
    addresses = [partner for partner in partners if partner["type"] == "delivery"]
    links = []
    for address in addresses:
        phone = re.sub("[^0-9]", "", address["phone"] or "")
        email = (address["email"] or "").lower()
        name, zip_code = (
            _normalize_text(address[column]) for column in ("name", "zip")
        )
        match_keys = [
            (phone.strip("0"), ("phone", phone)),
            (email, ("email", email)),
            (name and zip_code, (name, zip_code, "")),
        ]
        links += [
            (address["partner_id"], key) for is_valid, key in match_keys if is_valid
        ]
    labels = connected_components(
        [address["partner_id"] for address in addresses], links
    )
    sizes = Counter(labels.values())
    return sorted((node, label, sizes[label]) for node, label in labels.items())


def identity_groups(products: list[dict]) -> list[tuple[int, int, int, int]]:
    links = [
        (product["product_id"], code)
        for product in products
        for code in [
            product["sku"],
            *(alias["name"] for alias in product["aliases"] or [] if alias),
        ]
        if code not in (None, "", "NULL")
    ]
    labels = connected_components(
        [product["product_id"] for product in products], links
    )
    sizes = Counter(labels.values())
    code_counts = Counter(
        label for label, _ in {(labels[node], code) for node, code in links}
    )
    return sorted(
        (node, label, sizes[label], code_counts[label])
        for node, label in labels.items()
    )


def similar_addresses(partners: list[dict]) -> dict[tuple[int, int], float]:
    trigrams = {}
    for partner in partners:
        text = _normalize_text(
            "".join(partner[column] or "" for column in ("name", "street", "zip"))
        )
        if partner["type"] == "delivery" and len(text) >= 3:
            trigrams[partner["partner_id"]] = {
                text[start : start + 3] for start in range(len(text) - 2)
            }
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in itertools.combinations(sorted(trigrams), 2)
    )
    return {(a, b): similarity for a, b, similarity in pairs if similarity >= 0.8}


def _normalize_text(text: str | None) -> str:
    return (text or "").lower().replace(" ", "")
