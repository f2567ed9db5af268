"""Tests for the protobuf wire format and key hashing. All corrupted payloads are synthetic."""

from __future__ import annotations

import random

from hypothesis import given, settings, strategies as st
from pyspark.sql.functions import col

from passbook.functions import keys
from passbook.operators.records import (
    decode_records,
    encode_records,
    assign_log_partitions,
)
from tests import plain
from tests.support import assert_same_rows, rows, create_dataframe

COMMAND_SCHEMA = "account_no string, command string, amount double"


def test_known_encodings(spark):
    expected = {
        ("acc-1", "deposit", 10.0): "0a056163632d31120b0a09110000000000002440",
        ("acc-1", "withdraw", 5.0): "0a056163632d31120b1209110000000000001440",
        ("acc-1", "get_balance", None): "0a056163632d3112021a00",
        ("acc-1", "deposit", 0.0): "0a056163632d3112020a00",
        ("", "withdraw", -0.0): "120b1209110000000000000080",
    }
    encoded = rows(
        encode_records(create_dataframe(spark, COMMAND_SCHEMA, expected)),
        "account_no",
        "command",
        "amount",
        "record_value",
    )
    assert {row[:3]: row[3].hex() for row in encoded} == expected


accounts = st.text() | st.sampled_from(
    ["x" * size for size in (127, 128, 16_383, 16_384, 70_000)]
)
commands = st.tuples(
    accounts,
    st.sampled_from(plain.COMMANDS),
    st.floats(allow_nan=False, allow_infinity=False),
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(commands, min_size=20))
def test_encoding_matches_protobuf_library_and_round_trips(spark, values):
    decoded_df = decode_records(
        encode_records(create_dataframe(spark, COMMAND_SCHEMA, values)).select(
            "record_value"
        )
    )
    expected_payloads = [plain.encode(*command) for command in values]
    assert_same_rows(
        decoded_df,
        [
            {"record_value": payload} | plain.decode(payload)
            for payload in expected_payloads
        ],
    )


def test_decoding_matches_protobuf_library_on_fuzzed_messages(spark):
    rng = random.Random(11)
    valid_messages = [
        plain.encode(account, command, amount)
        for account in ("", "aé")
        for command in plain.COMMANDS
        for amount in (0.0, 2.5)
    ]
    hex_fragments = "0801 7d00000000 5b08015c 5b 1200 1001 0a01ff 0a03eda080 12040a021001 12022200".split()
    payloads = [None, b""]
    for _ in range(20_000):
        payload = bytearray(
            b"".join(
                rng.choices(
                    valid_messages + [*map(bytes.fromhex, hex_fragments)],
                    k=rng.randint(1, 3),
                )
            )
        )
        if rng.random() < 0.5:
            payload[rng.randrange(len(payload))] = rng.choice([*range(32), 0x80, 0xFF])
        payloads.append(
            bytes(
                payload[: rng.randrange(len(payload))]
                if rng.random() < 0.1
                else payload
            )
        )
    decoded_df = decode_records(
        create_dataframe(
            spark, "record_value binary", [(payload,) for payload in payloads]
        )
    )
    expected = {payload: plain.decode(payload) for payload in payloads}
    # Field number 0 is always invalid, but the Python protobuf library accepts it inside an unknown group.
    expected[bytes.fromhex("5b00015c")] = plain.decode(None)
    assert_same_rows(
        decoded_df,
        [{"record_value": payload} | expected[payload] for payload in payloads],
    )


def test_hashes_partitions_and_buckets(spark):
    expected = {
        "acc-1": (92627429, 4, 29),
        "37488374": (1799228160, 0, 0),
        "acc-100": (-1179352411, 1, -1),
        "": (0, 0, 0),
        "Aa": (2112, 2, 12),
        "BB": (2112, 2, 12),
        "\U0001f600": (1772899, 4, 19),
        "polygenelubricants": (-2147483648, 3, -8),
    }
    assigned_df = assign_log_partitions(
        create_dataframe(spark, "account_no string", [(key,) for key in expected])
    )
    actual = rows(
        assigned_df.withColumn("bucket", keys.account_bucket(col("key_hash")))
    )
    assert {row[0]: row[1:] for row in actual} == expected
