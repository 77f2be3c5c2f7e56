import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docmart.entities import TEXT, TEXT_LIST, TIME, make_schema
from docmart.operators import json_reading, normalize
from docmart.operators.flatten import flatten, explode_json_leaves
from docmart.operators.json_reading import with_json_object
from tests import by_hand
from tests.helpers import assert_rows_equal, column, make_df, rows, utc
from tests.odd_shop import PAYLOADS

# Fragments concatenated at random to fuzz the parser with mostly malformed JSON.
JSON_FRAGMENTS = [*'[]{},: \n1-"\\', '"a"', '"a":', "[1]", '{"a":1}', "null", "//", "é"]


def assert_normalization_matches_reference(spark, texts):
    input_df = make_df(spark, "text string, payload string", zip(texts, texts))
    for row in rows(normalize.normalize_json(input_df, "payload")):
        assert (row["payload"] and json.loads(row["payload"])) == by_hand.payload(
            row["text"]
        ), row["text"]


def test_parses_only_complete_objects_and_arrays_as_json(spark):
    assert_normalization_matches_reference(spark, PAYLOADS)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_json_validation_matches_python_parser(spark, rng):
    assert_normalization_matches_reference(
        spark,
        [
            "".join(rng.choices(JSON_FRAGMENTS, k=rng.randint(1, 6)))
            for _ in range(2000)
        ],
    )


def test_serializes_typed_values_to_json_preserving_nulls(spark):
    schema = "entries array<struct<a:int>>, flag boolean, number double"
    df = make_df(spark, schema, [([{"a": None}, None], True, 0.5)])
    for col_name in df.columns:
        df = normalize.normalize_json(df, col_name)
    assert_rows_equal(df, [('[{"a":null},null]', "true", "0.5")])


def test_string_fields_preserve_number_formatting(spark):
    values = [
        "5",
        "5.0",
        "-500.0",
        "0.0",
        "-0",
        "4.7",
        "0.0000001",
        "1" + "0" * 25,
        "7" * 42,
        "12345678.5e0",
        "[5.0]",
    ]
    raw_df = make_df(
        spark,
        "body string",
        [(f'{{"key": {value}, "items": [{value} , "5", null]}}',) for value in values],
    )
    parsed_df = with_json_object(
        raw_df, "document", F.col("body"), make_schema(key=TEXT, items=TEXT_LIST)
    )
    assert_rows_equal(
        parsed_df.select("document.*"),
        [(value, [value, "5", None]) for value in values],
    )


def test_extreme_payloads_round_trip_unchanged(spark):
    values = [
        "1e400",
        "1e-400",
        "7" * 42,
        "7" * 1_100,
        '"\\ud83d"',
        '"\\\\ud83d\\udc00"',
        "[" * 30_000 + "]" * 30_000,
    ]
    payloads = [(f'{{"a":{value}}}',) for value in values] + [
        (f'{{"{"n" * 60_000}":1}}',)
    ]
    assert_rows_equal(
        normalize.normalize_json(make_df(spark, "payload string", payloads), "payload"),
        payloads,
    )


def test_large_payload_parser_matches_spark_parser(spark, monkeypatch):
    payloads = [
        *PAYLOADS,
        r'{"b": "\u001f\\u00e9\n/é", "Ａ": [true, {"z": -1.5, "a": {}}], "🎁": "\ud83c\udf81"}',
    ]
    payloads_df = make_df(spark, "id int, payload string", enumerate(payloads))
    spark_results = [
        rows(normalize.normalize_json(payloads_df, "payload")),
        rows(explode_json_leaves(payloads_df, "payload")),
    ]
    monkeypatch.setattr(json_reading, "_LARGE_BYTES", -1)
    assert_rows_equal(
        normalize.normalize_json(payloads_df, "payload"), spark_results[0]
    )
    assert_rows_equal(explode_json_leaves(payloads_df, "payload"), spark_results[1])


def test_one_hot_encode_matches_exactly_and_distinguishes_missing_column_from_null(
    spark,
):
    devices_df = make_df(
        spark, "id int, device string", enumerate(["mobile", "other", "Mobile", None])
    )
    encoded_df = normalize.one_hot_encode(devices_df, "device", ["mobile", "other"])
    assert encoded_df.columns == ["id", "device_mobile", "device_other"]
    assert_rows_equal(
        encoded_df,
        [(0, True, False), (1, False, True), (2, False, False), (3, False, False)],
    )
    assert_rows_equal(
        normalize.one_hot_encode(spark.range(1), "device", ["mobile", "other"]),
        [(0, None, None)],
    )


def test_conform_to_schema_casts_adds_and_drops_columns(spark):
    raw_df = make_df(
        spark,
        "extra int, seq int, as_text string, naive timestamp_ntz, items array<int>",
        [
            (
                0,
                1,
                "2024-03-10 02:30:00",
                datetime(2024, 3, 10, 2, 30, 0, 500),
                [404, None],
            )
        ],
    )
    schema = make_schema(items=TEXT_LIST, as_text=TIME, naive=TIME, absent=TEXT)
    expected = (
        1,
        ["404", None],
        utc("2024-03-10 02:30"),
        utc("2024-03-10 02:30:00.000500"),
        None,
    )
    assert_rows_equal(
        normalize.conform_to_schema(raw_df, schema, keep=["seq"]), [expected]
    )


def test_cast_int_or_default_handles_variant_and_numeric_columns(spark):
    cases = {
        "4.7": 4,
        "-1.5": -1,
        '"4"': 4,
        '"4.7"': 0,
        '"x"': 0,
        "true": 1,
        "9": 9,
        "1e11": 0,
        "[5]": 0,
        "null": 0,
    }
    variant_df = make_df(spark, "text string", zip(cases)).withColumn(
        "rating", F.parse_json("text")
    )
    assert_rows_equal(
        normalize.cast_int_or_default(variant_df, "rating"), cases.items()
    )
    numeric_df = make_df(spark, "rating double", [(4.7,), (float("nan"),), (None,)])
    assert sorted(
        column(normalize.cast_int_or_default(numeric_df, "rating", -1), "rating")
    ) == [-1, -1, 4]


def test_empty_to_null_converts_only_empty_strings(spark):
    df = make_df(spark, "text string", [("",), (" ",), ("0",)])
    assert_rows_equal(normalize.empty_to_null(df, "text"), [(None,), (" ",), ("0",)])


def test_add_timestamp_evaluates_current_time_once(spark):
    start_time = datetime.now().astimezone()
    timestamped_df = normalize.add_timestamp(spark.range(1), "at")
    assert column(timestamped_df, "at") == column(timestamped_df, "at")
    assert start_time <= column(timestamped_df, "at")[0] <= datetime.now().astimezone()


def test_flatten_names_columns_by_path_and_preserves_arrays(spark):
    schema = "a struct<b:int, `c.d`:struct<e:int>>, items array<struct<f:int>>, payload struct<g:int>"
    nested_df = make_df(
        spark,
        schema,
        [({"b": 1, "c.d": {"e": 2}}, [{"f": 3}], {"g": 4}), (None, None, None)],
    )
    flat_df = flatten(nested_df, keep=["payload"])
    assert flat_df.columns == ["a.b", "a.c.d.e", "items", "payload"]
    assert_rows_equal(flat_df, [(1, 2, [{"f": 3}], {"g": 4}), (None, None, None, None)])
    assert flatten(nested_df, "_").columns == ["a_b", "a_c.d_e", "items", "payload_g"]


def test_explode_json_leaves_handles_deep_nesting(spark):
    nested_df = make_df(spark, "body string", [('{"a":' * 200 + "true" + "}" * 200,)])
    assert_rows_equal(
        explode_json_leaves(nested_df, "body").select("path", "kind"),
        [(".".join("a" * 200), "boolean")],
    )
