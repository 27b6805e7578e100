"""A small, deterministic market dataset covering edge cases.

All data is synthetic, including the malformed JSON documents and misspelt names.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from tests.builders import make_attribute, make_document, make_price

# Date ranges that cover every age bucket, with gaps of whole weeks and months between them.
DATE_RANGES = {
    date(2024, 2, 27): 12,
    date(2024, 4, 5): 3,
    date(2024, 8, 17): 4,
    date(2024, 12, 29): 5,
    date(2025, 3, 7): 2,
    date(2025, 3, 10): 1,
}
DAYS = [
    start + timedelta(days=n)
    for start, length in DATE_RANGES.items()
    for n in range(length)
]

PRODUCTS = [*range(1, 58), -7, 2**40, 2**63 - 1]
UNCATALOGUED_PRODUCT_ID = 999
EDGE_CASE_PRICES = [
    None,
    None,
    0.0,
    -0.0,
    1.005,
    2.675,
    -3.5,
    0.004,
    900.0,
    float("nan"),
    float("inf"),
]
HUGE_PRICES = [9999999999.99, 9999999999.995, -9999999999.99, 1e300]
EDGE_CASE_PRINTING_TYPES = ["normal", "Holofoil ", "", "Folié"]
RARITIES = (
    ["Plain"] * 5 + ["Shiny"] * 4 + ["None", "plain", "", "Étoile ★", "Untiered", "New"]
)
NAMES = [
    "Abra",
    "Abro",
    " ABRA ",
    "Émber",
    "émber",
    "Ember",
    "ab",
    "",
    "𝔄bra",
    None,
    "Longtailfox",
]


def make_edge_case_market(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    products = [_make_product(rng, product_id) for product_id in PRODUCTS]
    prices = [
        row
        for product_id in [*PRODUCTS[1:], UNCATALOGUED_PRODUCT_ID]
        for row in _prices(rng, product_id)
    ]
    prices += [
        make_price(None, DAYS[3], 1.0),
        make_price(None, DAYS[4], None, sub_type_name=None),
    ] * 2
    prices += [make_price(2, DAYS[3], 1.0, sub_type_name=None), *rng.sample(prices, 40)]
    prices += [make_price(None, DAYS[n], 1.0, group_id=8) for n in (1, 2, 11, 12, 20)]
    prices += [prices[5]] * (len(prices) // 2)
    rng.shuffle(prices)
    return {
        "card_sets": _sets(),
        "card_products": products + products[:3] * 2,
        "product_attributes": [
            row for p in [*PRODUCTS, 998] for row in _make_attributes(rng, p)
        ],
        "card_prices": prices,
        "rarity_tiers": _make_rarity_tiers(),
        "release_overrides": _make_release_overrides(),
        "lookup_files": _make_lookup_files(),
        "price_corrections": [_make_correction(rng, number) for number in range(120)],
        "card_registry": [_make_registry_card(rng, number) for number in range(70)],
        "feed_documents": _make_catalog_documents(rng, products)
        + _make_price_documents(rng),
    }


def _sets() -> list[dict]:
    columns = (
        "group_id",
        "group_name",
        "abbreviation",
        "is_supplemental",
        "published_on",
    )
    rows = [
        (1, "First", "AB1", False, "2024-03-01T00:00:00"),
        (2, "Second", " ab1 ", True, "2024-02-28T23:59:59.999"),
        (3, "Vintage", "Éx", None, "2001-07-22"),
        (4, None, "", False, "2025-03-06T01:51:28.9"),
        (5, "Announced", None, False, "TBA"),
        (6, "First", "zz", False, None),
        (7, "Unreviewed", "u", False, "2025-03-06T10:00:00"),
        (8, "Next week", "n", False, "2025-03-19T00:00:00"),
        (9, "No such day", "x", False, "2025-02-30T00:00:00"),
    ]
    # This timestamp falls in the hour skipped by Auckland's daylight saving transition.
    return [
        dict(zip(columns, row), modified_on="2024-09-29T02:30:00.25") for row in rows
    ]


def _make_rarity_tiers() -> list[dict]:
    rows = [
        ("Plain", 10, "base", True),
        ("Shiny", None, "ultra", True),
        ("None", 3, "excluded", False),
        ("Étoile ★", 1, "chase", None),
        ("Untiered", 1, None, True),
        ("Retired", 4, "rare", True),
    ]
    columns = "rarity", "card_count", "rarity_tier", "is_analysis_eligible"
    return [dict(zip(columns, row)) for row in rows]


def _make_release_overrides() -> list[dict]:
    rows = [
        (2, date(2024, 2, 29), None),
        (4, None, False),
        (8, None, True),
        (77, DAYS[0], False),
    ]
    return [
        dict(zip(("set_id", "set_release_date", "is_cohort_eligible"), row))
        for row in rows
    ]


def _make_lookup_files() -> list[dict]:
    tiers_csv = (
        "rarity,card_count,rarity_tier,is_analysis_eligible\r\n"
        "Plain,,rare,true\r\n"
        "New,2,chase,true"
    )
    overrides_csv = (
        "set_id,set_release_date,is_cohort_eligible,set_name,notes,source_url\n"
        '4,2024-03-03,true,,"Found, ""at last""\nin a flyer",\n'
        "3,,false,Vintage,,\n"
    )
    return [
        {"file_name": "rarity_tiers.csv", "body": tiers_csv},
        {"file_name": "release_overrides.csv", "body": overrides_csv},
        {"file_name": "notes.csv", "body": '"never closed'},
    ]


def _make_product(rng: random.Random, product_id: int) -> dict:
    return {
        "product_id": product_id,
        "group_id": rng.choice([1] * 7 + [2, 2, 2, 3, 4, 4, 5, 6, 77, None]),
        "product_name": rng.choice(NAMES),
        "clean_name": f"clean {product_id}",
        "modified_on": rng.choice(
            ["2024-01-02T03:04:05.67", "2024-01-02T03:04:05", "soon", None]
        ),
    }


def _make_attributes(rng: random.Random, product_id: int) -> list[dict]:
    rows = [
        make_attribute(
            product_id,
            "HP",
            rng.choice(["60", " 60 ", "60+", "", "120", "3000000000", None]),
        ),
        make_attribute(
            product_id, rng.choice(["HP", "rarity", "Card Type", None]), "90"
        ),
        make_attribute(product_id, "Stage", rng.choice(["Basic", "Grown", None])),
        make_attribute(product_id, "Card Text", "<b>Bites</b>\r\nhard " * 200),
    ]
    rows = rng.sample(rows, rng.randint(0, 4))
    if rng.random() < 0.85:
        number = rng.choice(
            [f"{n:03}/99" for n in range(12)] + ["sv1", " 7A ", "/9", None]
        )
        rows += [make_attribute(product_id, "Number", number)]
        rows += [
            make_attribute(product_id, "Rarity", rng.choice([*RARITIES, None]))
        ] * rng.randint(1, 2)
    return rows


def _prices(rng: random.Random, product_id: int) -> list[dict]:
    default_types = ["Normal", "Reverse Holofoil"]
    printing_types = rng.choice(
        [default_types] * 3 + [["Normal"], rng.sample(EDGE_CASE_PRINTING_TYPES, 2)]
    )
    rows = []
    for printing_type in printing_types:
        price = rng.choice([0.03, 0.5, 1.0, 5.0, 40.0])
        for day in DAYS:
            price = round(price * rng.choice([1, 1, 1, 0.8, 0.95, 1.1]), 2)
            edge_case_price = rng.choice(
                EDGE_CASE_PRICES + (HUGE_PRICES if product_id % 10 == 0 else [])
            )
            arrival_delay = timedelta(days=rng.choice([0] * 12 + [2, 25]))
            row = make_price(
                product_id,
                day,
                edge_case_price if rng.random() < 0.15 else price,
                group_id=rng.choice([1] * 9 + [3]),
                sub_type_name=printing_type,
                low_price=price / 3,
                mid_price=rng.choice([price * 1.2, price, None]),
                direct_low_price=edge_case_price,
                landed_at=datetime.combine(day, time(21)) + arrival_delay,
            )
            if rng.random() < 0.94:
                rows.append(row)
    return rows


def _make_correction(rng: random.Random, number: int) -> dict:
    return make_price(
        rng.choice([*PRODUCTS[:5], UNCATALOGUED_PRODUCT_ID, None]),
        rng.choice([DAYS[2], DAYS[20], date(2024, 6, 1)]),
        rng.choice([*EDGE_CASE_PRICES, 7.77, 8.88]),
        correction_id=number * 37 % 120,
        sub_type_name=rng.choice(["Normal", "Normal", "Etched", None]),
        landed_at=datetime(2025, 3, rng.randint(1, 3)),
    )


def _make_registry_card(rng: random.Random, number: int) -> dict:
    return {
        "registry_id": number * 11 % 70,
        "set_code": rng.choice(
            ["ab1", " AB1", "Éx", "éx", "ZZ", "other", "other", "", None]
        ),
        "collector_number": rng.choice(
            [*map(str, range(14)), "0SV1", "07a/1", "", None]
        ),
        "card_name": rng.choice([*NAMES, "Longtaiilfo", "Abracadabra", "bra"]),
        "artist": rng.choice(["Ana", "ana", "", None]),
        "subtypes": rng.choice([None, [], ["Swift", "Swift", None], ["Swift", "Ana"]]),
        "legalities": rng.choice([None, {"standard": "Legal"}, {"expanded": "Legal"}]),
    }


def _make_catalog_documents(rng: random.Random, products: list[dict]) -> list[dict]:
    def make_item(product: dict) -> dict:
        rarity = {
            "name": "Rarity",
            "displayName": "Rarity",
            "value": rng.choice(RARITIES),
        }
        text = {"name": "Card Text", "value": 'Says "hé"\n\\ 😀'}
        return {
            "productId": product["product_id"],
            "groupId": product["group_id"],
            "name": product["product_name"],
            "extendedData": rng.choice(
                [[rarity, text, {}]] * 4 + [[rarity, rarity], [], None]
            ),
            "shipping": {"weights": [1, 2]},
        }

    sets = [
        {"groupId": n, "name": "Set", "publishedOn": "2024-06-02T08:00:00"}
        for n in (1, 2, 4)
    ]
    items = [make_item(product) for product in products[4:]]
    return [
        make_document("live/3/groups/0.json", sets[:2], success=True),
        make_document(
            "live/3/groups/1.json", [*sets[1:], {"name": "Without an id"}], success=None
        ),
        make_document("live/31/groups/0.json", [], success=False),
        make_document("live/3/1/products/0.json", items[:30]),
        make_document(
            "live/3/1/products/1.json",
            [*items[28:], {"productId": 500}, {"name": "Nobody"}],
        ),
        make_document("live/3/2/products/0.json"),
        make_document("live/3/3/products/0.json", [{"productId": 501}], success=False),
        {
            "doc_path": "live/3/5/products/0.json",
            "body": '{"results": [{"productId": 5',
        },
    ]


def _make_price_documents(rng: random.Random) -> list[dict]:
    def make_items() -> list[dict]:
        price_items = [
            {
                "productId": p,
                "subTypeName": "Normal",
                "marketPrice": rng.choice([1, 2.5, None]),
            }
            for p in rng.sample(PRODUCTS, 20)
        ]
        return [
            *price_items,
            price_items[0],
            {"lowPrice": 1e-3},
            {"productId": 6, "subTypeName": "Fresh"},
        ]

    invalid_paths = [
        "archive/2024-02-30/3/1/prices/0.json",
        "archive/2024-06-01/3/1/products/0.json",
        "Live/3/1/prices/0.json",
        "live/3/1/prices/0.json\n",
        f"live/3/{'1' * 19}/prices/0.json",
        "",
    ]
    bodies = [
        "",
        "null",
        "[{}]",
        '"text"',
        "{} {}",
        "{}",
        '{"results": {}}',
        '{"results": "[1]"}',
    ]
    return [
        make_document("live/3/1/prices/0.json", make_items()),
        make_document("live/3/3/prices/0.json", make_items(), success=False),
        make_document("archive/2024-02-07/3/1/prices/0.json", make_items()),
        make_document(
            "archive/2024-06-01/3/1/prices/0.json", make_items(), success=False
        ),
        make_document("archive/2024-06-01/31/1/prices/0.json", make_items()),
        make_document("archive/2024-06-02/3/1/prices/0.json", make_items()),
        {
            "doc_path": "archive/2024-06-02/3/2/prices/0.json",
            "body": '{"results": [{}]',
        },
        make_document("archive/2024-06-03/3/1/prices/0.json", []),
        *[
            make_document(f"archive/2025-03-{n:02}/3/55/prices/7.json", make_items())
            for n in (9, 10, 12)
        ],
        {
            "doc_path": "archive/2025-03-11/3/1/prices/0.json",
            "body": json.dumps({"results": make_items(), "success": True}, indent=2),
        },
        *[make_document(path, make_items()) for path in invalid_paths],
        *[
            {"doc_path": f"live/8/groups/{n}.json", "body": body}
            for n, body in enumerate(bodies)
        ],
    ]
