"""Check the raw JSON queries against Python's parser. SQL engines parse JSON too leniently to be a reference."""

import json
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from docmart.entities import ENTITIES, EVENTS, REVIEWS, SESSIONS
from docmart.plans import exports, feed_loads, queries
from docmart.plans.quarantine import quarantine_table_name
from docmart.sources.data_folder import DataFolder
from docmart.sources.feeds import EXPORT_SCHEMA, read_bundle_files
from tests import by_hand
from tests.by_hand import JSON_TYPE_NAMES, assert_tables_match, with_canonical_json
from tests.helpers import assert_rows_equal, column, dump_tables, dataset, make_df, rows


def read_entity_lines(data_dir, entity):
    lines = by_hand.iter_valid_lines(data_dir)
    return [
        (line_id, document)
        for line_id, collection, document in lines
        if collection == entity.collection
    ]


def iter_nested_fields(document, prefix=""):
    for name, value in document.items():
        yield prefix + name, value
        if isinstance(value, dict):
            yield from iter_nested_fields(value, f"{prefix}{name}.")


def expected_payload_summary(details):
    if details is None:
        return None, None, None
    value = by_hand.payload(details)
    return (
        by_hand.to_canonical_json(value),
        JSON_TYPE_NAMES[type(value)],
        by_hand.page(value),
    )


def test_event_page_traffic(result, data_dir):
    def extract_page(details):
        return (
            details
            if details and details.startswith("/")
            else by_hand.page(by_hand.parse_json(details))
        )

    counts = Counter(
        (
            event["timestamp"] and event["timestamp"].date(),
            event["event_type"],
            extract_page(event["details"]),
        )
        for event in by_hand.get_current_documents(data_dir, EVENTS)
    )
    assert_rows_equal(result, [(*group, count) for group, count in counts.items()])


def test_normalize_mixed_payloads(result, data_dir):
    payloads = [
        (line_id, document.get("details"))
        for line_id, document in read_entity_lines(data_dir, EVENTS)
    ]
    expected = [
        (
            line_id,
            None if raw is None else JSON_TYPE_NAMES[type(raw)],
            *expected_payload_summary(raw),
        )
        for line_id, raw in payloads
    ]
    assert_rows_equal(with_canonical_json(rows(result), "details"), expected)


def test_read_export_sessions(result, data_dir):
    lines = read_entity_lines(data_dir, SESSIONS)
    expected = [
        (line_id, *by_hand.to_table_row(SESSIONS, document).values())
        for line_id, document in lines
    ]
    assert_rows_equal(result, expected)


def test_coerce_mixed_reviews(result, data_dir):
    reviews = [
        (line_id, by_hand.to_table_row(REVIEWS, document))
        for line_id, document in read_entity_lines(data_dir, REVIEWS)
    ]
    expected = [
        (line_id, row["review_id"], row["rating"], row["review_text"])
        for line_id, row in reviews
    ]
    assert_rows_equal(result, expected)


def test_flatten_documents(result, data_dir):
    def to_typed_columns(value):
        json_type = JSON_TYPE_NAMES[type(value)]
        return (
            json_type,
            by_hand.text(value) if json_type in ("string", "boolean") else None,
            float(value) if json_type == "number" else None,
            *(
                (len(value), by_hand.to_canonical_json(value))
                if json_type == "array"
                else (None, None)
            ),
        )

    expected = [
        (line_id, path, *to_typed_columns(value))
        for line_id, _, document in by_hand.iter_valid_lines(data_dir)
        for path, value in iter_nested_fields(document)
        if not isinstance(value, dict)
    ]
    assert_rows_equal(with_canonical_json(rows(result), "list_json"), expected)


def test_flatten_session_clients(result, data_dir):
    paths = ("app.name", "app.build", "screen.width", "consent.ads", "consent.topics")
    expected = []
    for line_id, document in read_entity_lines(data_dir, SESSIONS):
        if isinstance(document.get("client"), dict):
            name, build, *rest = map(
                dict(iter_nested_fields(document["client"])).get, paths
            )
            expected.append(
                (
                    line_id,
                    by_hand.text(document.get("session_id")),
                    name,
                    by_hand.text(build),
                    *rest,
                )
            )
    assert result.columns[2:] == ["client_" + path.replace(".", "_") for path in paths]
    assert_rows_equal(result, expected)


def test_schema_drift_report(result, data_dir):
    valid_line_counts = Counter()
    line_ids_by_field = defaultdict(set)
    for line_id, collection, document in by_hand.iter_valid_lines(data_dir):
        valid_line_counts[collection] += 1
        for path, value in iter_nested_fields(document):
            line_ids_by_field[collection, path, JSON_TYPE_NAMES[type(value)]].add(
                line_id
            )
    expected = [
        (
            *field,
            len(line_ids),
            len(line_ids) / valid_line_counts[field[0]],
            min(line_ids),
            max(line_ids),
        )
        for field, line_ids in line_ids_by_field.items()
    ]
    assert_rows_equal(result, expected)


def test_validate_export_lines(result, data_dir):
    time_fields = [
        "start_time",
        "end_time",
        "timestamp",
        "created_at",
        "updated_at",
        "last_updated",
        "submitted_at",
    ]

    def get_rejection_reason(line):
        if line["collection"] not in by_hand.ENTITY_BY_COLLECTION:
            return "unknown_collection"
        if (document := by_hand.parse_json(line["body"])) is None:
            return "malformed"
        if (
            key := document.get(by_hand.ENTITY_BY_COLLECTION[line["collection"]].key)
        ) is None:
            return "missing_key"
        if isinstance(key, str) and len(key) > 50:
            return "long_key"
        if any(
            document.get(name) is not None and not by_hand.time(document[name])
            for name in time_fields
        ):
            return "bad_time"
        return None

    validated_lines = [
        (line["line_id"], line["collection"], get_rejection_reason(line))
        for line in dataset(data_dir, "export_lines")
    ]
    assert_rows_equal(result, [line for line in validated_lines if line[2]])


def test_routes_each_line_unchanged_to_exactly_one_partition(spark, odd_dir, warehouse):
    exports.route_lines(warehouse, DataFolder(spark, odd_dir).export_lines())
    routed_df = warehouse.read(exports.ROUTED_LINES_TABLE)
    assert_rows_equal(
        routed_df.select("line_id", "collection", "body"),
        dataset(odd_dir, "export_lines"),
    )
    assert all(
        line["folder"] == ("quarantine" if line["reason"] else line["collection"])
        for line in rows(routed_df)
    )


def test_read_export_quarantines_malformed_lines(spark, odd_dir, warehouse):
    exports.read_export(warehouse, DataFolder(spark, odd_dir).export_lines(), SESSIONS)
    malformed_lines = [
        (line["line_id"], line["body"])
        for line in dataset(odd_dir, "export_lines")
        if line["collection"] == SESSIONS.collection
        and by_hand.parse_json(line["body"]) is None
    ]
    assert malformed_lines
    assert_rows_equal(
        warehouse.read(quarantine_table_name("export_lines")).select(
            "seq", "rejected_text"
        ),
        malformed_lines,
    )


def test_stream_route_export(result, data_dir):
    lines_by_key = by_hand.group_by_key(by_hand.iter_valid_lines(data_dir))
    expected = [
        (*key, len(lines), lines[0][0], lines[-1][0])
        for key, lines in lines_by_key.items()
    ]
    assert_rows_equal(result, expected)


def test_load_staged_bundles(result, data_dir):
    versions_by_key = by_hand.group_by_key(by_hand.iter_bundle_documents(data_dir))
    expected = [
        (*key, len(versions), versions[0][1].get("_id"), versions[-1][1].get("_id"))
        for key, versions in versions_by_key.items()
    ]
    assert_rows_equal(result, expected)


def expected_bundle_log(data_dir):
    version_groups = by_hand.group_by_key(
        by_hand.iter_bundle_documents(data_dir)
    ).values()
    document_counts = Counter(
        bundle_id for versions in version_groups for bundle_id, _ in versions
    )
    insert_counts = Counter(versions[0][0] for versions in version_groups)
    bodies = dict(
        sorted(
            (row["bundle_id"], row["body"])
            for row in dataset(data_dir, "staged_bundles")
        )
    )
    statuses = {
        bundle_id: "FAILED" if by_hand.parse_json(body) is None else "LOADED"
        for bundle_id, body in bodies.items()
    }
    return [
        (
            bundle_id,
            statuses[bundle_id],
            document_counts[bundle_id],
            insert_counts[bundle_id],
            running_total,
        )
        for bundle_id, running_total in zip(
            bodies, accumulate(insert_counts[bundle_id] for bundle_id in bodies)
        )
    ]


def test_resume_staged_loads(result, data_dir):
    assert_rows_equal(result, expected_bundle_log(data_dir))


def test_bundle_load_rolls_back_on_failure_and_resumes(
    spark, odd_dir, warehouse, monkeypatch
):
    bundles = DataFolder(spark, odd_dir).bundles()
    feed_loads.load_pending_bundles(warehouse, bundles, loads=5, stop_after=1)
    after_first_load = dump_tables(warehouse)
    assert len(after_first_load[feed_loads.BUNDLE_LOG_TABLE]) == 10

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(feed_loads, "_log_rows", lambda *_: 1 / 0)
        feed_loads.load_pending_bundles(warehouse, bundles)
    assert dump_tables(warehouse) == after_first_load

    feed_loads.load_pending_bundles(warehouse, bundles, loads=2)
    assert_rows_equal(
        warehouse.read(feed_loads.BUNDLE_LOG_TABLE), expected_bundle_log(odd_dir)
    )
    assert_tables_match(warehouse, by_hand.iter_bundle_documents(odd_dir))

    final_snapshot = warehouse.tables()
    feed_loads.load_pending_bundles(warehouse, bundles)
    assert all(
        warehouse.tables().folders(name) == final_snapshot.folders(name)
        for name in final_snapshot.names
    )


def test_bundle_files_load_in_numeric_order(spark, tmp_path, warehouse):
    staging_dir = tmp_path / "staged"
    staging_dir.mkdir()
    for file_number, status in ((9, "open"), (10, "closed")):
        tickets = [
            {"ticket_id": "t1", "status": status, "user_id": f"u{file_number}"},
            {"status": status},
        ]
        (staging_dir / f"v2-bundle-{file_number}.json").write_text(
            json.dumps({"SupportTickets": tickets}, indent=2)
        )
    # Intentionally truncated file.
    (staging_dir / "v2-bundle-11.json").write_text(
        '{"SupportTickets": [{"ticket_id": "t2"}'
    )

    feed_loads.load_bundles(warehouse, read_bundle_files(spark, str(staging_dir)))
    assert_rows_equal(
        warehouse.read("support_tickets").select("ticket_id", "user_id", "status"),
        [("t1", "u9", "closed")],
    )
    quarantine_df = warehouse.read(quarantine_table_name("staged_bundles")).orderBy(
        "seq"
    )
    assert column(quarantine_df, "reason") == [
        "missing_key",
        "missing_key",
        "malformed",
    ]
    assert column(quarantine_df, "rejected_text")[::2] == [
        '{"status":"open"}',
        '{"SupportTickets": [{"ticket_id": "t2"}',
    ]


def test_each_bundle_file_loads_exactly_once_regardless_of_name(tmp_path, warehouse):
    staging_dir = tmp_path / "staged files"
    staging_dir.mkdir()
    for name in ("2024-01-05", "2024-02-05", "data", None):
        if name:
            (staging_dir / f"{name}.json").write_text(
                json.dumps({"EventLogs": [{"event_id": "e", "details": name}]})
            )
        feed_loads.load_bundle_files(warehouse, str(staging_dir))
    assert (
        column(warehouse.read(feed_loads.BUNDLE_LOG_TABLE), "status") == ["LOADED"] * 3
    )
    assert column(feed_loads.get_key_lineage(warehouse.tables()), "documents") == [3]
    assert column(warehouse.read(EVENTS.table), "details") == ['"data"']


def test_loads_140_mb_bundle_and_rejects_truncated_bundle(tmp_path, warehouse):
    staging_dir = tmp_path / "staged"
    staging_dir.mkdir()
    body = json.dumps(
        {
            "ModerationQueue": [
                {"review_id": f"r{n}", "trace": "x" * 14_000} for n in range(10_000)
            ]
        }
    )
    (staging_dir / "1.json").write_text(body)
    # Intentionally truncated file.
    (staging_dir / "2.json").write_text(body[: 20 << 20])
    feed_loads.load_bundle_files(warehouse, str(staging_dir))
    expected = [(0, "LOADED", 10_000, 10_000, 10_000), (1, "FAILED", 0, 0, 10_000)]
    assert_rows_equal(warehouse.read(feed_loads.BUNDLE_LOG_TABLE), expected)


def test_parses_valid_lines_exceeding_spark_parser_limits(spark):
    oversized_fields = [
        '"a":' + '{"a":' * 1_001 + "1" + "}" * 1_001,
        '"a":' + "7" * 1_100,
        f'"{"n" * 60_000}":1',
    ]
    bodies = [
        f'{{"event_id": "e", "details": {{"page": "/a", {field}}}}}'
        for field in oversized_fields
    ]
    lines = make_df(
        spark,
        EXPORT_SCHEMA,
        [(line_id, EVENTS.collection, body) for line_id, body in enumerate(bodies)],
    )
    assert column(exports.validate_lines(lines), "reason") == [None] * 3
    expected = [
        (line_id, "object", f'{{{field},"page":"/a"}}', "object", "/a")
        for line_id, field in enumerate(oversized_fields)
    ]
    assert_rows_equal(exports.extract_event_payloads(lines), expected)
    paths = column(
        exports.flatten_document_fields(lines)
        .filter("kind = 'number'")
        .orderBy("line_id"),
        "path",
    )
    assert paths == ["details" + ".a" * 1_002, "details.a", "details." + "n" * 60_000]


def test_load_document_exports(result, data_dir):
    lines_with_id = [
        line
        for line in by_hand.iter_valid_lines(data_dir)
        if isinstance(line[2].get("_id"), str)
    ]
    expected = []
    for (collection, key), versions in by_hand.group_by_key(
        sorted(lines_with_id, key=lambda line: line[2]["_id"])
    ).items():
        entity, (_, first), (_, last) = (
            by_hand.ENTITY_BY_COLLECTION[collection],
            versions[0],
            versions[-1],
        )
        (row,) = by_hand.upsert(
            [by_hand.to_table_row(entity, document) for document in (first, last)],
            entity.key,
            entity.updated,
        )
        payload = by_hand.payload(last.get(entity.payload))
        array_length = len(payload) if isinstance(payload, list) else None
        leading_values = (
            entity.table,
            key,
            first["_id"],
            last["_id"],
            *expected_payload_summary(last.get(entity.payload))[:2],
            array_length,
        )
        expected.append(
            (*leading_values, *map(row.get, result.columns[len(leading_values) :]))
        )
    assert_rows_equal(with_canonical_json(rows(result), "payload"), expected)


def test_second_export_upserts_in_object_id_order_and_quarantines_missing_ids(
    spark, warehouse
):
    def load_reviews(*reviews):
        lines = [
            (line_id, REVIEWS.collection, json.dumps({"review_id": "r"} | review))
            for line_id, review in enumerate(reviews)
        ]
        feed_loads.load_exports(warehouse, make_df(spark, EXPORT_SCHEMA, lines))

    load_reviews({"_id": "0b", "rating": 5, "flags": {"spam": [1.5]}})
    load_reviews({"_id": "0a", "rating": 1, "flags": []}, {"_id": 7})
    assert_rows_equal(
        warehouse.read(REVIEWS.table).select("rating", "flags"), [(1, '{"spam":[1.5]}')]
    )
    assert column(
        warehouse.read(quarantine_table_name("document_exports")), "reason"
    ) == ["missing_id"]
    assert {entity.table for entity in ENTITIES} < set(warehouse.tables().names)


def test_missing_bundles_raise_path_not_found(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        queries.load_staged_bundles(spark, str(tmp_path))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_bundle_files(spark, str(tmp_path / "absent"))
