"""Tests for packing and unpacking census records as shuffle messages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from passbook.llm import census

RECORD_DTYPE = np.dtype([("receiver", "u4"), ("number", "u2")])


@pytest.mark.parametrize("count, receivers", [(0, 1), (50, 1), (50, 7), (50, 10**9)])
def test_messages_preserve_record_order_and_sender_per_receiver(count, receivers):
    receiver_ids = np.random.default_rng(0).integers(0, receivers, count)
    sent = census.records(RECORD_DTYPE, receiver=receiver_ids, number=np.arange(count))
    message_batches = [
        census._pack_messages(sent, receiver_ids, sender_id) for sender_id in (3, 4)
    ]
    assert message_batches[0]["receiver"].to_pylist() == sorted(set(receiver_ids))

    # The last index is out of range, so its empty slice simulates a batch that receives no replies.
    for i, receiver_id in enumerate([*sorted(set(receiver_ids)), -1]):
        messages = pa.Table.from_batches(
            [batch[i : i + 1] for batch in message_batches]
        )
        actual, sender_ids = census._unpack_messages(messages, RECORD_DTYPE)
        expected = sent[receiver_ids == receiver_id].tolist()
        assert (actual.tolist(), sender_ids.tolist()) == (
            expected * 2,
            [3] * len(expected) + [4] * len(expected),
        )
