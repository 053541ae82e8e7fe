"""Payload decoding, time parsing and the accept rule on hand-built messages."""

from __future__ import annotations

import datetime as dt

from clickwise.operators import events as evops
from clickwise.sources.messages import MESSAGE_SCHEMA, keyed_messages

# Made-up payloads for the test, one per edge case.
GOOD = b'{"event_id":"e1","user_id":7,"item_id":3,"event_type":"view","event_time":"2024-03-04T00:00:00Z","device":"mobile","country":"us","session_id":"s1"}'
PAYLOADS = [
    ("ok", GOOD, None),
    ("old_time_field", b'{"user_id":1,"item_id":2,"event_type":"click","timestamp":"2024-03-04T02:00:00.123456+02:00"}', None),
    ("both_fields", b'{"user_id":1,"event_type":"click","event_time":"2024-03-04T00:00:00Z","timestamp":"2024-03-04T00:00:00Z"}', None),
    ("null_event_time", b'{"user_id":1,"event_type":"x","event_time":null,"timestamp":"2024-03-04T00:00:00-05:00"}', None),
    ("extra_unknown_type", b'{"user_id":1,"event_type":"page_view","event_time":"2024-03-04T00:00:00+05:30","app_version":"9"}', None),
    ("no_item", b'{"user_id":1,"event_type":"view","event_time":"2024-03-04T00:00:00Z"}', None),
    ("space_around", b" \n" + GOOD + b"\r\n ", None),
    ("bad_json", b"{bad", "payload"),
    ("single_quotes", b"{'user_id': 1}", "payload"),
    ("array", b"[1]", "payload"),
    ("json_null", b"null", "payload"),
    ("empty", b"", "payload"),
    ("null_value", None, "payload"),
    ("cut_off", b'{"user_id":1,"event_type":"vi', "payload"),
    ("second_value", GOOD + b" " + GOOD, "payload"),
    ("field_behind", GOOD + b',"x":2', "payload"),
    ("value_behind", GOOD + b",2", "payload"),
    ("bracket_behind", GOOD + b"]", "payload"),
    ("brace_behind", GOOD + b"}", "payload"),
    ("array_behind", GOOD + b",[1", "payload"),
    ("repeated_key", b'{"user_id":1,"user_id":2,"event_type":"view","event_time":"2024-03-04T00:00:00Z"}', "payload"),
    ("bad_utf8", b'{"user_id":1,"event_type":"v\xffiew","event_time":"2024-03-04T00:00:00Z"}', "payload"),
    ("user_missing", b'{"event_type":"view","event_time":"2024-03-04T00:00:00Z"}', "user"),
    ("user_text", b'{"user_id":"7","event_type":"view","event_time":"2024-03-04T00:00:00Z"}', "user"),
    ("user_big", b'{"user_id":3000000000,"event_type":"view","event_time":"2024-03-04T00:00:00Z"}', "user"),
    ("user_fraction", b'{"user_id":7.5,"event_type":"view","event_time":"2024-03-04T00:00:00Z"}', "user"),
    ("type_null", b'{"user_id":1,"event_type":null,"event_time":"2024-03-04T00:00:00Z"}', "event_type"),
    ("time_missing", b'{"user_id":1,"event_type":"view"}', "time"),
    ("time_word", b'{"user_id":1,"event_type":"view","event_time":"x"}', "time"),
    ("time_impossible", b'{"user_id":1,"event_type":"view","event_time":"2024-13-45T00:00:00Z"}', "time"),
    ("time_digits", b'{"user_id":1,"event_type":"view","event_time":"1709510400"}', "time"),
    ("time_space", b'{"user_id":1,"event_type":"view","event_time":" 2024-03-04T00:00:00Z"}', "time"),
    ("time_no_offset", b'{"user_id":1,"event_type":"view","event_time":"2024-03-04T00:00:00"}', "time"),
    ("time_seven_digits", b'{"user_id":1,"event_type":"view","event_time":"2024-03-04T00:00:00.1234567Z"}', "time"),
]


def _messages(spark):
    rows = [(b"k", v, "user-events", 0, i, dt.datetime(2024, 3, 4)) for i, (_, v, _) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_each_message_gets_its_reason(spark):
    got = {r["offset"]: r["reason"] for r in evops.decoded_messages(_messages(spark)).collect()}
    for i, (name, _, reason) in enumerate(PAYLOADS):
        assert got[i] == reason, name


def test_accepted_and_rejected_partition_the_input(spark):
    m = _messages(spark)
    acc, rej = evops.split_messages(m)
    offsets = sorted([r.offset for r in acc.collect()] + [r.offset for r in rej.collect()])
    assert offsets == list(range(len(PAYLOADS)))


def test_decode_keeps_fields_exactly_and_nulls_bad_payloads(spark):
    rows = {r["offset"]: r for r in evops.decode_events(_messages(spark)).collect()}
    ok = rows[0]
    assert (ok.event_id, ok.user_id, ok.item_id, ok.event_type, ok.device, ok.country) == ("e1", 7, 3, "view", "mobile", "us")
    assert rows[1].event_time == "2024-03-04T02:00:00.123456+02:00"
    assert rows[3].event_time == "2024-03-04T00:00:00-05:00"
    assert rows[[n for n, *_ in PAYLOADS].index("user_text")].user_id is None
    for i, (_, _, reason) in enumerate(PAYLOADS):
        if reason == "payload":
            assert all(rows[i][c] is None for c in ("event_id", "user_id", "item_id", "event_type", "event_time"))


def test_time_parse_converts_offsets_to_utc(spark):
    rows = {r["offset"]: r for r in evops.event_times(_messages(spark)).collect()}
    assert rows[1].event_time == dt.datetime(2024, 3, 4, 0, 0, 0, 123456)
    assert rows[3].event_time == dt.datetime(2024, 3, 4, 5, 0, 0)
    assert rows[4].event_time == dt.datetime(2024, 3, 3, 18, 30, 0)


def test_interaction_rows_keep_every_message(spark):
    assert evops.interaction_rows(_messages(spark)).count() == len(PAYLOADS)


def test_keyed_publish_round_trips(spark):
    acc = evops.accepted_events(_messages(spark))
    published = keyed_messages(acc).selectExpr("key", "value", "'t' AS topic", "0 AS partition", "monotonically_increasing_id() AS offset", "current_timestamp() AS timestamp")
    back = evops.accepted_events(published)
    cols = ["event_id", "user_id", "item_id", "event_type", "event_time", "device", "country", "session_id"]
    want = sorted((tuple(r) for r in acc.select(*cols).collect()), key=repr)
    got = sorted((tuple(r) for r in back.select(*cols).collect()), key=repr)
    assert got == want
    keys = {bytes(r.key) for r in keyed_messages(acc).collect()}
    assert keys == {b"7", b"1"}
