import math
from collections import Counter
from datetime import timedelta

import pytest

from docmart import entities
from docmart.entities import EVENTS, RECOMMENDATIONS, REVIEWS, SESSIONS, TICKETS
from docmart.sources import synthetic
from docmart.sources.synthetic import generate_documents
from tests.helpers import assert_rows_equal, dataset, rows, utc

SAMPLE_SIZE = 12_000


@pytest.fixture
def made(spark):
    return lambda entity: rows(generate_documents(spark, entity, SAMPLE_SIZE, seed=5))


def assert_uniform(values, domain):
    """Assert that the values cover exactly the domain, with each count within five standard errors of uniform."""
    counts = Counter(values)
    assert counts.keys() == set(domain)
    expected = sum(counts.values()) / len(counts)
    assert all(
        abs(count - expected) <= 5 * math.sqrt(expected) for count in counts.values()
    )


def assert_hours_in_january(timestamps, hours=24):
    assert all(ts.replace(day=1, hour=0) == utc("2024-01-01") for ts in timestamps)
    assert_uniform((ts.day for ts in timestamps), range(1, 32))
    assert_uniform((ts.hour for ts in timestamps), range(hours))


def assert_uniform_samples(samples, domain, lengths):
    assert all(len(set(sample)) == len(sample) for sample in samples)
    assert_uniform(map(len, samples), lengths)
    assert_uniform((sample[0] for sample in samples if sample), domain)


def test_generates_sessions(made):
    sessions = made(SESSIONS)
    assert [row["session_id"] for row in sessions] == [
        f"sess_{i:04d}" for i in range(SAMPLE_SIZE)
    ]
    assert (
        len({row["object_id"] for row in sessions if len(row["object_id"]) == 24})
        == SAMPLE_SIZE
    )
    assert_uniform(
        (row["user_id"] for row in sessions), [f"user_{i}" for i in range(1, 51)]
    )
    assert_hours_in_january([row["start_time"] for row in sessions])
    assert_uniform(
        (
            (row["end_time"] - row["start_time"]) / timedelta(minutes=1)
            for row in sessions
        ),
        range(5, 121),
    )
    assert_uniform_samples(
        [row["actions"] for row in sessions], entities.ACTIONS, range(2, 6)
    )
    paths = [row["pages_visited"] for row in sessions]
    assert all(
        path == ["/home", "/products", *path[2:3], "/cart", "/checkout"][: len(path)]
        for path in paths
    )
    assert_uniform(
        (path[2] for path in paths if len(path) > 2),
        [f"/products/{i}" for i in range(1, 101)],
    )
    combinations = [
        (device, length) for device in entities.DEVICES for length in range(2, 6)
    ]
    assert_uniform(
        ((row["device"], len(row["pages_visited"])) for row in sessions), combinations
    )


def test_generates_events(made):
    events = made(EVENTS)
    assert_hours_in_january([row["timestamp"] for row in events])
    assert_uniform((row["event_type"] for row in events), entities.EVENT_TYPES)
    assert_uniform(
        (row["details"] for row in events), ["/home", "/products", "/cart", "/checkout"]
    )


def test_generates_tickets(made):
    tickets = made(TICKETS)
    assert_hours_in_january([row["created_at"] for row in tickets], hours=13)
    assert_uniform(
        (
            (row["updated_at"] - row["created_at"]) / timedelta(hours=1)
            for row in tickets
        ),
        range(1, 49),
    )
    assert_uniform(
        (row["status"] for row in tickets), ["open", "pending", "closed", "resolved"]
    )
    assert_uniform((row["issue_type"] for row in tickets), entities.ISSUE_TYPES)
    for row in tickets:
        thread = [
            (message["sender"], utc(message["timestamp"]))
            for message in row["messages"]
        ]
        assert thread == [("user", row["created_at"]), ("support", row["updated_at"])]


def test_generates_recommendations(made):
    recommendations = made(RECOMMENDATIONS)
    assert_uniform(
        (len(row["recommended_products"]) for row in recommendations), range(1, 6)
    )
    products = [
        product for row in recommendations for product in row["recommended_products"]
    ]
    assert_uniform(products, [f"prod_{i}" for i in range(100, 1000)])
    assert_uniform(
        (
            (row["last_updated"] - utc("2024-01-01")) / timedelta(hours=1)
            for row in recommendations
        ),
        range(169),
    )


def test_generates_reviews(made):
    reviews = made(REVIEWS)
    assert_hours_in_january([row["submitted_at"] for row in reviews])
    assert_uniform((row["rating"] for row in reviews), "12345")
    assert_uniform((row["review_text"] for row in reviews), synthetic.REVIEW_TEXTS)
    assert (
        len(
            {
                row["review_text"]
                for row in reviews
                if "А" <= row["review_text"][0] <= "Я"
            }
        )
        == 4
    )
    assert_uniform(
        (row["moderation_status"] for row in reviews), entities.MODERATION_STATUSES
    )
    assert_uniform_samples(
        [row["flags"] for row in reviews], entities.REVIEW_FLAGS, range(3)
    )


def test_seeded_generation_is_deterministic_regardless_of_partitioning(
    spark, monkeypatch
):
    baseline = rows(generate_documents(spark, SESSIONS, 300, seed=1))
    monkeypatch.setattr(synthetic, "_ROWS_PER_TASK", 7)
    assert_rows_equal(generate_documents(spark, SESSIONS, 300, seed=1), baseline)
    assert rows(generate_documents(spark, SESSIONS, 300, seed=2)) != baseline


def test_seed_collections(result, data_dir):
    scale_factor = math.ceil(len(dataset(data_dir, "session_docs")) / 1000)
    collection_specs = {
        "UserSessions": (100, "sess", range(2, 6)),
        "EventLogs": (200, "evt", [None]),
        "SupportTickets": (50, "ticket", [2]),
        "UserRecommendations": (30, None, range(1, 6)),
        "ModerationQueue": (80, "rev", range(3)),
    }
    expected = [
        (collection, doc_no, prefix and f"{prefix}_{doc_no:04d}")
        for collection, (count, prefix, _) in collection_specs.items()
        for doc_no in range(count * scale_factor)
    ]
    assert_rows_equal(result.select("collection", "doc_no", "doc_key"), expected)
    user_ids = {f"user_{i + 1}" for i in range(50 * scale_factor)}
    for row in rows(result):
        assert row["user_id"] in (
            [None] if row["collection"] == "EventLogs" else user_ids
        )
        assert row["list_size"] in collection_specs[row["collection"]][2]
        assert row["doc_time"].replace(day=1, hour=0) == utc("2024-01-01")
