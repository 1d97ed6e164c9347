"""Tests for message parsing and serialization. The corrupt payloads are synthetic."""

import json
import random

import pytest

from stancetide.operators.hourly import (
    aggregate_hourly_totals,
    parse_and_label_messages,
)
from stancetide.operators.messages import (
    get_accepted_messages,
    decode_messages,
    encode_messages,
    get_rejected_messages,
    with_float32_time,
)
from stancetide.schemas import COMMENT_MESSAGE_SCHEMA, ENVELOPE_SCHEMA
from tests.builders import (
    epoch_at,
    make_envelopes,
    make_df,
    make_lexicon_scorer,
    to_naive_utc,
    make_payload,
)
from tests.comparing import collect_sorted_rows

REJECTION_CASES = [
    (None, "malformed"),
    (b"", "malformed"),
    (b"null", "malformed"),
    (b"[" + make_payload() + b"]", "malformed"),
    (make_payload()[:-1], "malformed"),
    (make_payload() + b" trailing", "malformed"),
    (make_payload() + make_payload(), "malformed"),
    (make_payload() + b"]", "malformed"),
    (make_payload() + b",0] }", "malformed"),
    (make_payload().replace(b'"', b"'"), "malformed"),
    (make_payload().replace(b"agreed", b"agr\xffed"), "malformed"),
    (make_payload().replace(b"agreed", b"agr\ned"), "malformed"),
    (make_payload(timestamp=float("nan")), "malformed"),
    (b"{}", "no_time"),
    (make_payload(timestamp=str(epoch_at(10))), "no_time"),
    (make_payload(timestamp="NaN"), "no_time"),
    (make_payload(timestamp=-0.5), "no_time"),
    (make_payload(timestamp=253_402_300_800), "no_time"),
    (make_payload(timestamp=None, subreddit=None), "no_time"),
    (make_payload(subreddit=None), "no_community"),
]


def log(spark, payloads):
    return make_df(spark, make_envelopes(payloads), ENVELOPE_SCHEMA)


def test_invalid_messages_are_rejected_with_raw_payload_and_reason(spark):
    messages_df = log(spark, [payload for payload, _ in REJECTION_CASES])
    rejected_rows = collect_sorted_rows(
        get_rejected_messages(messages_df).select("msg_id", "value", "reason")
    )
    assert [row[1:] for row in rejected_rows] == REJECTION_CASES
    assert get_accepted_messages(messages_df).isEmpty()


@pytest.mark.parametrize("flair", ["flat", {"list": [1, {}]}])
def test_malformed_detection_matches_strict_json_parser(spark, flair):
    rng = random.Random(0)
    valid_payload = make_payload(body='a [link](x) and "quotes"', flair=flair)

    def mutate_payload() -> bytes:
        start = rng.randrange(len(valid_payload) + 1)
        random_bytes = bytes(rng.choices(b'{}[]",:\\ 0e\n\xc3', k=rng.randrange(3)))
        return (
            valid_payload[:start]
            + random_bytes
            + valid_payload[start + rng.randrange(3) :]
        )

    def is_json_object(payload: bytes) -> bool:
        try:
            return isinstance(json.loads(payload.decode()), dict)
        except ValueError:
            return False

    payloads = [mutate_payload() for _ in range(3000)]
    malformed_df = get_rejected_messages(log(spark, payloads)).filter(
        "reason = 'malformed'"
    )
    assert collect_sorted_rows(malformed_df.select("msg_id", "value")) == [
        (msg_id, payload)
        for msg_id, payload in enumerate(payloads)
        if not is_json_object(payload)
    ]


def test_field_type_mismatch_preserves_other_fields(spark):
    payloads = [make_payload(ups=ups) for ups in ("7", 1.0, 2**31, {"ups": 7})]
    payloads += [
        b" \n"
        + make_payload(ups=-(2**31), body={"a": [1, True]}, id=5, extra=1)
        + b"\n"
    ]
    assert collect_sorted_rows(
        get_accepted_messages(log(spark, payloads)).select(
            "msg_id", "id", "body", "ups"
        )
    ) == [
        *((msg_id, "c1", "agreed", None) for msg_id in range(4)),
        (4, "5", '{"a":[1,true]}', -(2**31)),
    ]


def test_event_time_preserves_microsecond_precision(spark):
    timestamps = [0, 1.000001, epoch_at(10, 0, 0.123457), 253_402_300_799]
    parsed_df = get_accepted_messages(
        log(spark, [make_payload(timestamp=ts) for ts in timestamps])
    )
    assert collect_sorted_rows(parsed_df.select("event_time")) == [
        (to_naive_utc(ts),) for ts in timestamps
    ]


def test_encoded_messages_include_null_fields_and_round_trip(spark):
    fields = {
        "timestamp": epoch_at(10, 0, 0.25),
        "id": "",
        "body": ' "é\\ 🙂\r\n\u2028\x00\t',
        "ups": -1,
    }
    records_df = make_df(spark, [fields], COMMENT_MESSAGE_SCHEMA)
    encoded_df = encode_messages(records_df, COMMENT_MESSAGE_SCHEMA)
    assert (
        json.loads(encoded_df.first().value)
        == dict.fromkeys(COMMENT_MESSAGE_SCHEMA.names) | fields
    )
    assert collect_sorted_rows(
        decode_messages(encoded_df, COMMENT_MESSAGE_SCHEMA)
    ) == collect_sorted_rows(records_df)


def test_hourly_totals_count_non_null_ids_and_sum_all_upvotes(spark):
    payloads = [
        make_payload(ups=2**31 - 1),
        make_payload(ups=2**31 - 1),
        make_payload(id=None, ups=2, timestamp=epoch_at(10, 59, 59.999999)),
        make_payload(ups=None, timestamp=epoch_at(11)),
        make_payload(id=None, body=None),
    ]
    assert collect_sorted_rows(
        aggregate_hourly_totals(
            parse_and_label_messages(log(spark, payloads), make_lexicon_scorer(spark))
        )
    ) == [
        (to_naive_utc(epoch_at(10)), "Harbour", "for", 2, 2**32),
        (to_naive_utc(epoch_at(10)), "Harbour", "unlabelled", 0, 1),
        (to_naive_utc(epoch_at(11)), "Harbour", "for", 1, None),
    ]


def test_float32_rounding_can_shift_event_time_into_next_hour(spark):
    messages_df = log(spark, [make_payload(timestamp=1_704_085_190)])
    rounded_df = with_float32_time(get_accepted_messages(messages_df))
    assert collect_sorted_rows(rounded_df.select("event_time")) == [
        (to_naive_utc(1_704_085_248),)
    ]
