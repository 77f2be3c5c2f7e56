"""Test that the models label rows correctly on any dataset and generalize to held-out data."""

import math
import re
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from docmart.entities import ISSUE_TYPES, RECOMMENDATIONS, REVIEWS, SESSIONS, TICKETS
from docmart.models import predictions, recommender, segments
from tests import by_hand
from tests.helpers import assert_rows_equal, column, dataset, make_df, rows, utc


def before(timestamp, cutoff):
    return timestamp is not None and timestamp < utc(cutoff)


def is_on_or_after(timestamp, cutoff):
    return timestamp is not None and timestamp >= utc(cutoff)


def drop_field(records, name):
    return [
        {key: value for key, value in row.items() if key != name} for row in records
    ]


def compute_roc_auc(records, label_col, score_col):
    is_positive = np.array([row[label_col] for row in records])
    ranks = pd.Series([row[score_col] for row in records]).rank()
    num_positive = is_positive.sum()
    return (ranks[is_positive].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * (len(records) - num_positive)
    )


def test_predict_purchase(result, data_dir, sample_dir):
    expected = []
    for row in dataset(data_dir, "stored_sessions"):
        purchased = None if row["actions"] is None else "purchase" in row["actions"]
        if row["start_time"]:
            in_training = purchased is not None and before(
                row["start_time"], "2024-02-15"
            )
            expected.append((row["session_id"], purchased, in_training))
    records = rows(result)
    assert_rows_equal(drop_field(records, "probability"), expected)
    assert all(0 <= row["probability"] <= 1 for row in records)
    if data_dir == sample_dir:
        held_out = [
            row
            for row in records
            if row["purchased"] is not None and not row["in_training"]
        ]
        assert compute_roc_auc(held_out, "purchased", "probability") >= 0.8


def test_purchase_probability_does_not_leak_future_data(spark, odd_dir):
    def predict_probabilities(sessions):
        scored_df = predictions.predict_purchase_probability(
            make_df(spark, SESSIONS.columns, sessions), utc("2024-03-01")
        )
        return {row["session_id"]: row["probability"] for row in rows(scored_df)}

    def perturb_future_data(row):
        pages = row["pages_visited"] or []
        overrides = {
            "end_time": None,
            "pages_visited": pages[:3] + ["/checkout"] * (len(pages) >= 3),
        }
        return (
            row
            | overrides
            | (
                {"actions": ["purchase"]}
                if is_on_or_after(row["start_time"], "2024-03-01")
                else {}
            )
        )

    sessions = dataset(odd_dir, "stored_sessions")
    assert predict_probabilities(map(perturb_future_data, sessions)) == pytest.approx(
        predict_probabilities(sessions), abs=1e-6
    )


def test_predict_review_rejection(result, data_dir, sample_dir):
    reviews = {
        row["review_id"]: row
        for row in by_hand.get_current_documents(data_dir, REVIEWS)
    }
    label_by_status = {"rejected": True, "approved": False}
    labels = {
        key: label_by_status.get(row["moderation_status"])
        for key, row in reviews.items()
    }
    expected = [
        (
            key,
            rejected,
            rejected is not None and before(reviews[key]["submitted_at"], "2024-03-15"),
        )
        for key, rejected in labels.items()
    ]
    records = rows(result)
    assert_rows_equal(drop_field(records, "risk"), expected)
    assert all(0 <= row["risk"] <= 1 for row in records)
    if data_dir == sample_dir:
        labeled = [row for row in records if row["rejected"] is not None]
        held_out = [
            row
            for row in labeled
            if is_on_or_after(reviews[row["review_id"]]["submitted_at"], "2024-03-15")
        ]
        assert compute_roc_auc(held_out, "rejected", "risk") >= 0.8


def test_predict_ticket_issue(result, data_dir, sample_dir):
    tickets = {row["ticket_id"]: row for row in dataset(data_dir, "stored_tickets")}
    labels = {
        key: row["issue_type"]
        for key, row in tickets.items()
        if row["issue_type"] in ISSUE_TYPES
    }
    expected = [
        (
            key,
            labels.get(key),
            key in labels and before(row["created_at"], "2024-02-10"),
        )
        for key, row in tickets.items()
    ]
    records = rows(result)
    assert_rows_equal(drop_field(records, "predicted_issue"), expected)

    predicted = {row["ticket_id"]: row["predicted_issue"] for row in records}
    issues_by_text = defaultdict(set)
    for key, row in tickets.items():
        user_messages = (
            entry["message"]
            for entry in row["messages"] or []
            if entry and entry["sender"] == "user"
        )
        issues_by_text[next(user_messages, None)].add(predicted[key])
    assert all(
        len(issues) == 1 and issues <= set(ISSUE_TYPES)
        for issues in issues_by_text.values()
    )
    if data_dir == sample_dir:
        held_out = [
            key
            for key in labels
            if is_on_or_after(tickets[key]["created_at"], "2024-02-10")
        ]
        assert mean(predicted[key] == labels[key] for key in held_out) >= 0.7


def test_predicts_only_issue_types_seen_in_training(spark):
    def make_ticket(ticket_id, issue_type, text):
        messages = [{"sender": "user", "message": text}]
        return {
            "ticket_id": str(ticket_id),
            "issue_type": issue_type,
            "created_at": utc("2024-01-01"),
            "messages": messages,
        }

    # Synthetic messages.
    tickets = [
        make_ticket(1, "shipping", "parcel lost"),
        make_ticket(2, "technical", "app crashes"),
        make_ticket(3, None, "App!"),
    ]
    predicted_df = predictions.predict_issue_types(
        make_df(spark, TICKETS.columns, tickets), utc("2024-02-01")
    )
    assert column(predicted_df.orderBy("ticket_id"), "predicted_issue") == [
        "shipping",
        "technical",
        "technical",
    ]


def test_predict_resolution_hours(result, data_dir, sample_dir):
    tickets = {
        row["ticket_id"]: row
        for row in by_hand.get_current_documents(data_dir, TICKETS)
    }
    actual_hours = {}
    for key, row in tickets.items():
        created_at = row["created_at"]
        updated_at = row["updated_at"]
        if (
            row["status"] in ("closed", "resolved")
            and created_at
            and updated_at
            and created_at <= updated_at
        ):
            actual_hours[key] = (updated_at - created_at).total_seconds() / 3600
    training_ids = {
        key for key in actual_hours if before(tickets[key]["updated_at"], "2024-03-01")
    }
    records = rows(result)
    assert_rows_equal(
        drop_field(records, "predicted_hours"),
        [(key, actual_hours.get(key), key in training_ids) for key in tickets],
    )
    predicted = {row["ticket_id"]: row["predicted_hours"] for row in records}
    assert all(0 <= value < math.inf for value in predicted.values())
    if data_dir == sample_dir:
        held_out = [
            key
            for key in actual_hours
            if is_on_or_after(tickets[key]["created_at"], "2024-03-01")
        ]

        def mean_abs_log_error(estimates):
            return mean(
                abs(math.log1p(estimates[key]) - math.log1p(actual_hours[key]))
                for key in held_out
            )

        assert mean_abs_log_error(predicted) <= 0.8 * mean_abs_log_error(
            dict.fromkeys(held_out, median(actual_hours[key] for key in training_ids))
        )


def test_user_segments(result, data_dir, sample_dir):
    sessions_by_user = defaultdict(list)
    for row in dataset(data_dir, "stored_sessions"):
        if row["user_id"] is not None:
            sessions_by_user[row["user_id"]].append(
                (row["pages_visited"] or [], row["actions"] or [])
            )
    expected = [
        (
            user,
            len(sessions),
            sum(len(pages) for pages, _ in sessions) / len(sessions),
            sum(len(actions) for _, actions in sessions) / len(sessions),
            sum("purchase" in actions for _, actions in sessions),
        )
        for user, sessions in sessions_by_user.items()
    ]
    records = rows(result)
    assert_rows_equal(drop_field(records, "segment"), expected)
    assignments = np.array([row["segment"] for row in records], dtype=int)
    segment_sizes = list(np.bincount(assignments, minlength=4))
    assert len(segment_sizes) == 4 and segment_sizes == sorted(
        segment_sizes, reverse=True
    )
    if data_dir == sample_dir:
        features = np.log1p([list(row.values())[1:5] for row in records])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = [
            features[assignments == segment_id].mean(axis=0) for segment_id in range(4)
        ]
        squared_distances = np.stack(
            [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        assert min(segment_sizes) > 0
        assert np.mean(squared_distances.argmin(axis=0) == assignments) >= 0.98
        assert (
            squared_distances[assignments, np.arange(len(assignments))].sum()
            <= 0.5 * (features**2).sum()
        )


def test_fewer_distinct_users_than_segments(spark):
    sessions = [
        {"user_id": user, "pages_visited": ["/home"]} for user in ("a", "b", "c", "c")
    ]
    segmented_df = segments.segment_users(make_df(spark, SESSIONS.columns, sessions))
    assert_rows_equal(
        segmented_df.select("user_id", "segment"), [("a", 0), ("b", 0), ("c", 1)]
    )


def test_learn_recommendations(result, data_dir, sample_dir):
    training_views = defaultdict(set)
    held_out_views = defaultdict(set)
    for row in dataset(data_dir, "stored_sessions"):
        for page in row["pages_visited"] or []:
            if (
                row["user_id"] is not None
                and row["start_time"]
                and re.fullmatch("/products/[0-9]+", page or "")
            ):
                views = (
                    training_views
                    if before(row["start_time"], "2024-02-10")
                    else held_out_views
                )
                views[row["user_id"]].add(page.replace("/products/", "prod_"))
    viewer_counts = Counter(
        product for products in training_views.values() for product in products
    )
    records = rows(result)
    assert_rows_equal(
        drop_field(records, "recommended_products"),
        [(user, len(products)) for user, products in training_views.items()],
    )
    recommendations = {row["user_id"]: row["recommended_products"] for row in records}
    for user, products in recommendations.items():
        unseen = viewer_counts.keys() - training_views[user]
        assert (
            len(products) == len(unseen.intersection(products)) == min(5, len(unseen))
        )
    if data_dir == sample_dir:
        by_popularity = sorted(
            viewer_counts, key=lambda product: (-viewer_counts[product], product)
        )
        popularity_baseline = {
            user: [
                product
                for product in by_popularity
                if product not in training_views[user]
            ][:5]
            for user in training_views
        }

        def count_hits(products_by_user):
            return sum(
                bool(held_out_views[user].intersection(products))
                for user, products in products_by_user.items()
            )

        assert count_hits(recommendations) > 1.25 * count_hits(popularity_baseline)


def test_vote_aggregation_bounds_partition_size(spark, monkeypatch):
    def make_session(index):
        pages = [f"/products/{(7 * index + offset) % 90}" for offset in range(3)]
        ids = {"session_id": f"s{index}", "user_id": f"u{index % 100}"}
        return ids | {"start_time": utc("2024-01-01"), "pages_visited": pages}

    def spy_top_rows(candidates_df, *args):
        partition_sizes.update(
            column(candidates_df.withColumn("task", F.spark_partition_id()), "task")
        )
        return original_top_rows(candidates_df, *args)

    sessions_df = make_df(spark, SESSIONS.columns, map(make_session, range(200)))
    partition_sizes = Counter()
    original_top_rows = recommender.top_rows
    monkeypatch.setattr(recommender, "_VOTES_PER_TASK", 150)
    monkeypatch.setattr(recommender, "top_rows", spy_top_rows)
    recommendations = column(
        recommender.recommend_products(sessions_df, utc("2024-02-01")),
        "recommended_products",
    )
    assert [len(set(products)) for products in recommendations] == [5] * 100
    assert sum(partition_sizes.values()) > 600 and max(partition_sizes.values()) <= 150


def test_upsert_recommendations_replaces_only_matching_users(spark, warehouse):
    schema = "user_id string, recommended_products array<string>"
    recommender.upsert_recommendations(
        warehouse,
        make_df(spark, schema, [("a", ["p1"]), ("b", ["p2"])]),
        utc("2024-01-01"),
    )
    recommender.upsert_recommendations(
        warehouse, make_df(spark, schema, [("b", [])]), utc("2024-01-02")
    )
    stored_df = warehouse.read(RECOMMENDATIONS.table)
    assert stored_df.schema == RECOMMENDATIONS.columns
    assert_rows_equal(
        stored_df, [("a", ["p1"], utc("2024-01-01")), ("b", [], utc("2024-01-02"))]
    )
