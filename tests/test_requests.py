"""Test request parsing, validation and enrichment. The malformed bodies are synthetic test data."""

import json
import random
from datetime import datetime

from tallyguard import schemas
from tallyguard.operators import requests
from tallyguard.operators.features import build_profiles_from_log
from tallyguard.operators.requests import (
    parse_requests,
    build_request_features,
    validate_requests,
)
from tallyguard.plans.scoring import ingest_requests
from tests.comparison import assert_same_rows
from tests.sample_data import make_df, make_request, make_example_log, write_rows

VALID_BODY = (
    '{"sender_id":"C1","receiver_id":"M1","amount":5,"type":"debit","x":{"y":[1,"z"]}}'
)
FORM_BODY = '{"sender_id":"C1","receiver_id":":M1:","amount":"5","type":"true"}'


def parse_bodies(spark, bodies):
    rows = [
        (request_id, datetime(2025, 3, 3), body)
        for request_id, body in enumerate(bodies)
    ]
    return (
        parse_requests(make_df(spark, schemas.REQUESTS_SCHEMA, rows))
        .orderBy("request_id")
        .collect()
    )


def test_reports_first_invalid_field(spark):
    cases = {
        f" \n{VALID_BODY}\n": None,
        None: "body",
        "[" + VALID_BODY + "]": "body",
        VALID_BODY + "," + VALID_BODY: "body",
        VALID_BODY + ',{"sender_id":"1"}]}': "body",
        VALID_BODY.replace('"', "'"): "body",
        VALID_BODY.replace("5", "NaN"): "body",
        "{}": "sender_id",
        '{"inner":' + VALID_BODY + "}": "sender_id",
        VALID_BODY.replace("receiver_id", "Receiver_Id"): "receiver_id",
        VALID_BODY.replace("5", "true"): "amount",
        VALID_BODY.replace("5", "1e999"): "amount",
        VALID_BODY.replace('"x"', '"amount":null,"x"'): "amount",
        VALID_BODY.replace("5", '{"a":1,"a":2}'): "amount",
        VALID_BODY.replace('"debit"', "7"): "type",
        VALID_BODY.replace('"debit"', '{"a":1,"a":2}'): "type",
        VALID_BODY.replace('"x"', "1"): "body",
    }
    assert [row.failed_field for row in parse_bodies(spark, cases)] == list(
        cases.values()
    )


def test_parses_field_values_without_trimming_strings(spark):
    body = '{"sender_id":1,"sender_id":42,"receiver_id":"","amount":" -1.5e1 ","type":" straße"}'
    (row,) = parse_bodies(spark, [body])
    assert (row.sender_id, row.receiver_id, row.amount, row.tx_type) == (
        "42",
        "",
        -15,
        " STRASSE",
    )


def test_non_string_values_preserve_raw_json(spark):
    json_literals = [
        "12345678.9",
        "1.50",
        "1e3",
        "-0",
        "true",
        '{"a:":[1.50,":b\\"",null,"2:",""]}',
    ]
    strings = ["1.50", ":", "7:", '"1":2', "{}", "\\", "x" * 30_000, '"' * 30_000]
    values = json_literals + [json.dumps(text) for text in strings]
    rows = parse_bodies(spark, [VALID_BODY.replace('"C1"', value) for value in values])
    assert [row.sender_id for row in rows] == json_literals + strings


def test_whole_cent_validation_uses_exact_json_digits(spark):
    cases = {
        "1e-400": True,
        "1.99900000000000000001e1": True,
        "12.500": False,
        "1.999e1": False,
    }
    rows = [
        (n, datetime(2025, 3, 3), VALID_BODY.replace("5", text))
        for n, text in enumerate(cases)
    ]
    flags = validate_requests(make_df(spark, schemas.REQUESTS_SCHEMA, rows)).orderBy(
        "request_id"
    )
    assert [row.bad_amount for row in flags.collect()] == list(cases.values())


def test_fuzzed_body_validation_matches_strict_json_parser(spark):
    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    rng, bodies = random.Random(5), []
    for _ in range(3000):
        offset = rng.randrange(len(VALID_BODY) + 1)
        inserted = "".join(rng.choices('{}[]",:\\ 0a\n', k=rng.randrange(3)))
        bodies.append(
            VALID_BODY[:offset] + inserted + VALID_BODY[offset + rng.randrange(3) :]
        )
    for body, row in zip(bodies, parse_bodies(spark, bodies), strict=True):
        assert (row.failed_field != "body") == is_json_object(body), body


def test_flags_each_validation_rule_independently(spark):
    rows = [
        make_request(0, sender_id=" ", receiver_id=5, type="cash_in", amount=0),
        make_request(1, sender_id=""),
        make_request(2, receiver_id=None),
        make_request(3, type="WIRE"),
        make_request(4, amount=-5),
        make_request(5, amount=19.999),
        (6, datetime(2025, 3, 3), "ping"),
    ]
    flags = validate_requests(
        make_df(spark, schemas.REQUESTS_SCHEMA, rows * 2)
    ).orderBy("request_id")
    assert [
        [name for name in flags.columns[1:] if row[name]] for row in flags.collect()
    ] == [
        [],
        ["bad_sender"],
        ["bad_receiver"],
        ["bad_type"],
        ["bad_amount"],
        ["bad_amount"],
        flags.columns[1:],
    ]


def test_features_use_sender_profile_or_fall_back_to_request_amount(spark):
    cases = [("C2", "400"), ("C9", 99), ("C9", 9), ("c2", 4), ("C4", -5), ("C8", -1)]
    rows = [
        make_request(n, sender_id=sender, amount=amount)
        for n, (sender, amount) in enumerate(cases)
    ]
    profiles = build_profiles_from_log(
        make_df(spark, schemas.LOG_SCHEMA, make_example_log())
    )
    actual = build_request_features(
        make_df(spark, schemas.REQUESTS_SCHEMA, rows), profiles
    )
    assert_same_rows(
        actual.select("request_id", "known_sender", *schemas.SENDER_FEATURES).collect(),
        [
            (0, True, 3, 39.0, 10.0),
            (1, False, 1, 99.0, 0.99),
            (2, False, 1, 9.0, 0.9),
            (3, False, 1, 4.0, 0.8),
            (4, True, 2, 99.0, -0.05),
            (5, False, 1, -1.0, 0.0),
        ],
    )


def test_failed_requests_are_quarantined_with_their_bodies(spark, tmp_path):
    invalid = make_request(2, amount="abc")
    source = write_rows(
        tmp_path / "in.parquet",
        schemas.REQUESTS_SCHEMA,
        [make_request(1), invalid, invalid],
    )
    assert (
        ingest_requests(
            spark, source, str(tmp_path / "all"), str(tmp_path / "bad")
        ).count()
        == 2
    )
    assert spark.read.parquet(str(tmp_path / "bad")).collect() == [
        (2, invalid[1], "amount", invalid[2])
    ]
