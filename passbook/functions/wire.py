"""The proto3 wire format of account commands, as column expressions.

A message is ``{1: string account, 2: payload}``. The payload holds one of ``1: deposit {2: double amount}``,
``2: withdraw {2: double amount}`` and ``3: get_balance {}``. Neither direction needs a connector jar or generated
code. Encoding stays in the JVM. Decoding locates the fields of a whole Arrow batch at once. Records that
are laid out unusually are walked together, a field per step, and only the broken or very odd ones go one by one.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    char,
    coalesce,
    concat,
    concat_ws,
    get,
    java_method,
    length,
    lit,
    lpad,
    shiftright,
    unhex,
    when,
)

# The commands in the order of their payload branches, which count from 1.
COMMAND_NAMES = ("deposit", "withdraw", "get_balance")

# Wire types of the protobuf encoding, and this message's tags: a tag is (field number << 3) | wire type.
_VARINT, _FIXED64, _SIZED, _GROUP_START, _GROUP_END, _FIXED32 = range(6)
_ACCOUNT, _PAYLOAD, _AMOUNT = 0x0A, 0x12, 0x11
_DEPOSIT, _WITHDRAW, _GET_BALANCE = _BRANCHES = (0x0A, 0x12, 0x1A)

# Fewer records than this are parsed faster one by one.
_MIN_VECTORIZED_RECORDS = 32


def command_name(branch: Column) -> Column:
    """The command for a payload branch or menu option from 1 to 3, else null."""
    return get(array(*map(lit, COMMAND_NAMES)), branch - 1)


def encode_message(account_no: Column, command: Column, amount: Column) -> Column:
    """The shortest encoding of a command: an empty account and an amount of positive zero are left out."""
    account = account_no.cast("binary")
    size = length(account)
    account_field = when(
        size > 0, concat(_bytes_literal(_ACCOUNT), _encode_varint(size), account)
    ).otherwise(_bytes_literal())

    bits = java_method(
        lit("java.lang.Double"), lit("doubleToRawLongBits"), coalesce(amount, lit(0.0))
    )
    swapped = java_method(
        lit("java.lang.Long"), lit("reverseBytes"), bits.cast("bigint")
    )
    little_endian = unhex(lpad(F.hex(swapped.cast("bigint")), 16, "0"))
    branch = when(command == "deposit", _bytes_literal(_DEPOSIT)).when(
        command == "withdraw", _bytes_literal(_WITHDRAW)
    )
    payload_field = (
        when(command == "get_balance", _bytes_literal(_PAYLOAD, 2, _GET_BALANCE, 0))
        # Only the text tells 0.0 from -0.0.
        .when(
            (amount == 0) & (amount.cast("string") == "0.0"),
            concat(_bytes_literal(_PAYLOAD, 2), branch, _bytes_literal(0)),
        ).otherwise(
            concat(
                _bytes_literal(_PAYLOAD, 11),
                branch,
                _bytes_literal(9, _AMOUNT),
                little_endian,
            )
        )
    )
    return concat(account_field, payload_field)


def locate_fields(value: Column | str) -> Column:
    """A struct of ``account_at`` (from 0), ``account_size``, ``branch`` and ``amount``; null for malformed bytes.

    The account's text is left for the JVM to cut out and check, so no strings are built in Python.
    """
    fields = "account_at bigint, account_size bigint, branch int, amount double"
    # A deterministic function would be copied into every later filter on its result, and run once more for each.
    return arrow_udf(_parse_batch, fields).asNondeterministic()(value)


def _bytes_literal(*values: int) -> Column:
    return lit(bytes(values))


def _encode_varint(number: Column) -> Column:
    """A positive 32-bit number in base 128, low digit first, with the top bit set on all digits but the last."""
    digits = []
    for shift in range(0, 32, 7):
        rest = shiftright(number, shift)
        digits.append(
            lpad(F.hex(when(rest > 127, rest % 128 + 128).when(rest > 0, rest)), 2, "0")
        )
    return when(number < 128, char(number).cast("binary")).otherwise(
        unhex(concat_ws("", *digits))
    )


def _parse_batch(values: pa.Array) -> pa.Array:
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    start, size = offsets[:-1], np.diff(offsets)
    # The padding lets every row be read as if it had the usual layout; sizes then tell which rows really do.
    data = np.concatenate(
        [np.frombuffer(data_buffer or b"", np.uint8), np.zeros(300, np.uint8)]
    )

    account_size = data[start + 1].astype(np.int64)
    tail = data[(start + 2 + account_size)[:, None] + np.arange(13)]
    tail_size = size - 2 - account_size
    framed = (data[start] == _ACCOUNT) & (account_size < 128) & (tail[:, 0] == _PAYLOAD)
    framed &= (
        (tail[:, 1] == tail_size - 2)
        & np.isin(tail[:, 2], _BRANCHES)
        & (tail[:, 3] == tail_size - 4)
    )
    has_amount = (tail_size == 13) & (tail[:, 4] == _AMOUNT)

    account_at = np.full(len(values), 2, np.int64)
    branch = (tail[:, 2] >> 3).astype(np.int32)
    amount = np.where(has_amount, tail[:, 5:].copy().view("<f8")[:, 0], 0.0)
    malformed = values.is_null().to_numpy(zero_copy_only=False)
    unusual = np.flatnonzero(~(framed & (has_amount | (tail_size == 4))) & ~malformed)
    *fields, finished = _parse_vectorized(data, start[unusual], offsets[unusual + 1])
    account_at[unusual], account_size[unusual], branch[unusual], amount[unusual] = (
        fields
    )
    for row in unusual[~finished]:
        try:
            account_at[row], account_size[row], branch[row], amount[row] = (
                _parse_fallback(values[row].as_py())
            )
        except ValueError:
            malformed[row] = True
    return pa.StructArray.from_arrays(
        [account_at, account_size, branch, amount],
        names=["account_at", "account_size", "branch", "amount"],
        mask=pa.array(malformed),
    )


def _parse_vectorized(
    data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """What :func:`_locate_unusual` gives for many records, and which of them this walk could finish.

    It gives up on a record with a broken field, a group or a second account, and on the last few long ones.
    """
    account_at, account_size, branch, depth = np.zeros((4, len(start)), np.int64)
    amount = np.zeros(len(start))
    at = start.copy()
    ends = np.stack([end] * 3)
    rows = np.arange(len(start))
    while len(rows) >= _MIN_VECTORIZED_RECORDS:
        for _ in ends:
            depth[rows] -= at[rows] == ends[depth[rows], rows]
            rows = rows[depth[rows] >= 0]
        level, (tag, value_at) = depth[rows], _decode_varints(data, at[rows])
        wire_type, (size, body_at) = tag & 7, _decode_varints(data, value_at)
        stops = {
            _VARINT: body_at,
            _SIZED: body_at + size,
            _FIXED64: value_at + 8,
            _FIXED32: value_at + 4,
        }
        stop = np.select(
            [wire_type == kind for kind in stops], list(stops.values()), len(data)
        )
        is_account = (level == 0) & (tag == _ACCOUNT)
        sound = (
            (stop <= ends[level, rows])
            & (tag >= 8)
            & (tag < 2**32)
            & ~(is_account & (account_at[rows] > 0))
        )
        sound &= (wire_type != _VARINT) | (body_at - value_at <= 10)

        named = sound & is_account
        chosen = sound & (level == 1) & np.isin(tag, _BRANCHES)
        account_at[rows[named]], account_size[rows[named]] = (body_at - start[rows])[
            named
        ], size[named]
        amount[rows[chosen & (tag >> 3 != branch[rows])]] = 0.0
        branch[rows[chosen]] = tag[chosen] >> 3
        priced = sound & (level == 2) & (tag == _AMOUNT)
        amount[rows[priced]] = data[value_at[priced, None] + np.arange(8)].view("<f8")[
            :, 0
        ]

        entered = chosen | sound & (level == 0) & (tag == _PAYLOAD)
        ends[level[entered] + 1, rows[entered]] = stop[entered]
        at[rows], depth[rows] = np.where(entered, body_at, stop), level + entered
        rows = rows[sound]
    return account_at, account_size, branch, amount, depth < 0


def _decode_varints(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number at each position and the position after it. One of more than five digits reads as at least 2**35."""
    number = np.zeros(len(at), np.int64)
    after = at.copy()
    going = np.arange(len(at))
    for place in range(11):
        digit = data[after[going]].astype(np.int64)
        number[going] |= (digit & 0x7F) << 7 * place if place < 5 else 2**35
        after[going] += 1
        if not len(going := going[digit >= 0x80]):
            break
    return number, after


def _parse_fallback(data: bytes) -> tuple[int, int, int, float]:
    """Apply the proto3 rules: unknown fields are skipped, the last value wins and repeated messages merge."""
    account_at = account_size = branch = 0
    amount = 0.0
    for tag, start, stop in _fields(data, 0, len(data)):
        if tag == _ACCOUNT:
            # Invalid text spoils the message even when a later field replaces it.
            data[start:stop].decode("utf-8")
            account_at, account_size = start, stop - start
        elif tag == _PAYLOAD:
            for choice, body_start, body_stop in _fields(data, start, stop):
                if choice not in _BRANCHES:
                    continue
                if choice >> 3 != branch:
                    branch, amount = choice >> 3, 0.0
                for inner, at, _ in _fields(data, body_start, body_stop):
                    if inner == _AMOUNT:
                        (amount,) = struct.unpack_from("<d", data, at)
    return account_at, account_size, branch, amount


def _fields(data: bytes, at: int, end: int) -> Iterator[tuple[int, int, int]]:
    """The tag and value range of each field between two positions. Obsolete groups are skipped whole."""
    open_groups = []
    while at < end:
        tag, start = _decode_varint(data, at, end)
        number, wire_type, at = tag >> 3, tag & 7, start
        if wire_type == _VARINT:
            _, at = _decode_varint(data, start, end)
        elif wire_type == _SIZED:
            size, start = _decode_varint(data, start, end)
            at = start + size
        elif wire_type in (_FIXED64, _FIXED32):
            at += 8 if wire_type == _FIXED64 else 4
        elif wire_type == _GROUP_START:
            open_groups.append(number)
        elif wire_type != _GROUP_END or not open_groups or open_groups.pop() != number:
            raise ValueError("unexpected wire type")
        if at > end or not 0 < number < 2**29:
            raise ValueError("field out of range")
        if not open_groups:
            yield tag, start, at
    if open_groups:
        raise ValueError("unclosed group")


def _decode_varint(data: bytes, at: int, end: int) -> tuple[int, int]:
    """A number of at most ten base-128 digits, and the position after it."""
    number = 0
    for place, digit in enumerate(data[at : min(end, at + 10)]):
        number |= (digit & 0x7F) << (7 * place)
        if digit < 0x80:
            return number, at + place + 1
    raise ValueError("unfinished number")
