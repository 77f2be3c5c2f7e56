"""Generate a small shop dataset dense in edge cases: nulls, ties, duplicates, hot keys and malformed JSON.

All of it, including the messages, the reviews and the corrupted text, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from docmart.entities import (
    DEVICE_FLAGS,
    ENTITIES,
    MODERATION_STATUSES,
    RECOMMENDATIONS,
    SESSIONS,
    TICKETS,
    Entity,
)
from tests.helpers import utc

PAGES = ["/home", "/products", "/products/1", "/cart", "/checkout"]
EDGE_CASE_PAGES = [f"/products/{suffix}" for suffix in ("2", "02", "3", "7\n", "٣")] + [
    "/Home",
    "",
    "/🎁",
    "/Ａ",
    None,
]
PAYLOADS = [
    *[
        "/home",
        "",
        " ",
        "42",
        "true",
        "null",
        '"quoted"',
        "{bad}",
        "[1] [2]",
        "[1],[2]",
        "[1]]",
        '[1],"end"]',
        None,
    ],
    *[
        "{}",
        "[]",
        '\t{"page": "/help"}\n',
        '{"page": "/a", "page": "/b"}',
        '{"page": 7}',
        '{"Page": "/a"}',
        "[NaN]",
    ],
    *[
        '{"page": null, "x": {"y": [null]}}',
        '{"page": "\\/\\u0436"}',
        "{'page': '/a'}",
        '{"page": "/a",}',
    ],
    '{"a": 1} x',
]
RATINGS = [
    "1",
    "3",
    "5",
    " 4",
    "+5",
    "05",
    "2\t",
    "-1",
    "9",
    "4.7",
    "5.0",
    "n/a",
    "",
    "99999999999",
    "٣",
    "1_0",
    None,
]
INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "2024-02-30 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10T10:00:00",
    "2024-03-10",
    17,
    [],
]
EXTRA_FIELDS = [
    {"a": {"b": {"c": {"d": {"e": {"f": [{"g": 1}]}}}}}, "client": "kiosk"},
    {
        "a.b": 1,
        "a": {"b": 2, "": {}},
        "client": {"app": {"name": "kiosk", "build": 7}, "screen": None},
    },
    {
        "User_Id": "{",
        "client": {
            "screen": {"width": 640},
            "consent": {"ads": False, "topics": [None]},
        },
    },
]
# Dates around the models' cutoffs, a leap day, and the start of daylight saving time in North America.
DAYS = [
    "2024-01-28",
    "2024-02-09",
    "2024-02-29",
    "2024-03-10",
    "2024-03-10",
    "2024-03-31",
    "2024-04-02",
]


class _ShopDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def code(self, prefix: str, cardinality: int):
        regular_id = f"{prefix}_{self.random.randint(2, cardinality)}"
        edge_case_id = self.pick(
            None, None, "", f"{prefix}_2 ", f"{prefix.upper()}_2", "é" * 50, "🎁" * 51
        )
        return self.random.choices(
            [f"{prefix}_1", regular_id, edge_case_id], [3, 6, 1]
        )[0]

    def time(self) -> datetime | None:
        offset = timedelta(
            minutes=30 * self.random.randint(-2, 7),
            microseconds=self.pick(0, 0, 0, 1, 18_000_000),
        )
        return None if self.random.random() < 0.1 else utc(self.pick(*DAYS)) + offset

    def list_of(self, make_element, max_length: int = 5) -> list | None:
        return (
            None
            if self.random.random() < 0.1
            else [make_element() for _ in range(self.random.randint(0, max_length))]
        )

    def pages(self) -> list | None:
        random_pages = self.list_of(
            lambda: self.pick(
                *PAGES, *EDGE_CASE_PAGES, f"/products/{self.random.randint(4, 15)}"
            )
        )
        return random_pages and PAGES[: self.random.randint(0, 4)] + random_pages

    def message(self) -> dict | None:
        timestamp = self.pick(
            _format_timestamp(self.time()),
            _format_timestamp(self.time()),
            "2024-03-10 02:30:00+03:00",
            *INVALID_TIMESTAMPS[:3],
        )
        sender = self.pick("user", "user", "support", "support", "Support", "bot", None)
        text = self.pick("The parcel is late.", 'Оплата "не прошла"\r\n🙂', "", None)
        return self.pick(
            None, *[{"sender": sender, "message": text, "timestamp": timestamp}] * 9
        )

    def value(self, field: str):
        field_generators = {
            "session_id": lambda: self.code("sess", 120),
            "event_id": lambda: self.code("evt", 150),
            "ticket_id": lambda: self.code("ticket", 80),
            "review_id": lambda: self.code("rev", 100),
            "user_id": lambda: self.code("user", 25),
            "product_id": lambda: self.code("prod", 6),
            "pages_visited": self.pages,
            "device": lambda: self.pick(
                "mobile", "mobile", "desktop", "tablet", "other", "Mobile", "tv", None
            ),
            "actions": lambda: self.list_of(
                lambda: self.pick("login", "purchase", "Purchase", None)
            ),
            "event_type": lambda: self.pick("click", "click", "view", "", None),
            "details": lambda: self.pick(*PAYLOADS),
            "status": lambda: self.pick(
                "open",
                "open",
                "pending",
                "closed",
                "resolved",
                "Open",
                "open ",
                "",
                None,
            ),
            "issue_type": lambda: self.pick(
                "payment", "shipping", "account", "other", None
            ),
            "messages": lambda: self.list_of(self.message),
            "recommended_products": lambda: self.list_of(lambda: self.code("prod", 6)),
            "review_text": lambda: self.pick("Fine.", "Ужасно!\n", "", " ", None),
            "rating": lambda: self.pick(*RATINGS),
            "moderation_status": lambda: self.pick(
                *MODERATION_STATUSES, "approved", "a/b", "", None
            ),
            "flags": lambda: self.list_of(
                lambda: self.pick("spam", "profanity", None), 3
            ),
        }
        if field in DEVICE_FLAGS:
            return self.pick(True, False, False, False, None)
        return field_generators.get(field, self.time)()

    def documents(self, entity: Entity) -> list[dict]:
        records = [
            {"seq": 3 * index - 20, "object_id": f"{index:024x}"}
            | {name: self.value(name) for name in entity.fields.names}
            for index in range(240)
        ]
        with_duplicates = records + self.random.sample(records, 30)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def table(self, entity: Entity) -> list[dict]:
        records = [
            {name: self.value(name) for name in entity.columns.names}
            for _ in range(240)
        ]
        return list(
            {
                row[entity.key]: row for row in records if row[entity.key] is not None
            }.values()
        )

    def loose_document(self, entity: Entity) -> str:
        document = {"_id": f"{self.random.getrandbits(96):024x}"}
        for name in entity.fields.names:
            value = self.value(name)
            if isinstance(value, datetime):
                text = _format_timestamp(value)
                value = self.pick(
                    text, text, text + "-03:30", self.pick(*INVALID_TIMESTAMPS)
                )
            if self.random.random() < (0.5 if name in ("details", "rating") else 0.1):
                value = self.pick(
                    404,
                    4.7,
                    -1.5,
                    10**11,
                    10**25,
                    True,
                    False,
                    [5, None, "x"],
                    {"page": "/a"},
                    {},
                )
            document[name] = value
        document = {
            name: value
            for name, value in document.items()
            if self.random.random() > 0.05
        }
        text = json.dumps(
            document | self.pick({}, {}, *EXTRA_FIELDS),
            ensure_ascii=self.pick(True, False),
        )
        return self.pick(*[text] * 5, f'{{"{entity.key}": "overridden", {text[1:]}')

    def damaged(self, text: str) -> str:
        malformed_variants = [
            text[:-2],
            text + text,
            text + "]",
            f"[{text}]",
            "",
            "null",
        ]
        return self.pick(*[text] * 14, f" \n{text}\t", *malformed_variants, "{}")

    def export_line(self, line_id: int) -> dict:
        entity = self.pick(*ENTITIES)
        collection = self.pick(
            *[entity.collection] * 15, "Wishlists", entity.collection.lower()
        )
        return {
            "line_id": line_id,
            "collection": collection,
            "body": self.damaged(self.loose_document(entity)),
        }

    def bundle(self, bundle_id: int) -> dict:
        def make_collection_json(entity: Entity) -> str:
            count = self.random.randint(0, 5)
            elements = [
                self.pick(*[self.loose_document(entity)] * 9, "null", "7")
                for _ in range(count)
            ]
            return self.pick(
                *[f"[{', '.join(elements)}]"] * 9, "null", self.loose_document(entity)
            )

        members = [
            f'"{entity.collection}": {make_collection_json(entity)}'
            for entity in self.random.choices(ENTITIES, k=4)
        ]
        body = "{" + ", ".join([*members, '"Wishlists": [{"user_id": "user_1"}]']) + "}"
        return {
            "bundle_id": bundle_id,
            "staged_at": utc("2024-03-01"),
            "body": self.damaged(body),
        }


def _format_timestamp(timestamp: datetime | None) -> str | None:
    return timestamp and str(timestamp.replace(tzinfo=None))


def generate_datasets(seed: int = 1) -> dict[str, list[dict]]:
    generator = _ShopDataGenerator(seed)
    return {entity.dataset: generator.documents(entity) for entity in ENTITIES} | {
        "stored_sessions": generator.table(SESSIONS),
        "stored_tickets": generator.table(TICKETS),
        "stored_recommendations": generator.table(RECOMMENDATIONS),
        "stored_log": [
            {"log_id": 7, "table_name": "user_sessions", "rows_processed": 3},
            {"log_id": 2},
        ],
        "export_lines": [
            generator.export_line(line_id)
            for line_id in generator.random.sample(range(5000), 600)
        ],
        "staged_bundles": [
            generator.bundle(bundle_id)
            for bundle_id in generator.random.sample(range(500), 50)
        ],
    }
