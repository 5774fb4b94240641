"""Synthetic chunk logs and a sequential reference implementation of the buffer for verifying replays."""

from __future__ import annotations

import random
from itertools import count, takewhile

MICROS_PER_MINUTE = 60_000_000


def generate_random_events(seed: int, min_events: int) -> list[tuple]:
    """Generate events with missing, duplicate and out-of-order chunks and markers, skewed to the user ``hot``."""
    rng, messages = random.Random(seed), []
    while len(messages) < min_events:
        user = rng.choice(["hot"] * 5 + ["warm"] * 2 + [f"user-{rng.randrange(20)}"])
        num_chunks = rng.choice([1, 2, 3, 4, 6, 9, 25])
        orders = [
            order
            for order in range(num_chunks)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
        ]
        orders += [None] * rng.choice([0, 1, 1, 1, 2]) + [10**12] * (rng.random() < 0.1)
        start = len(messages)
        messages += [
            (start + offset + rng.gauss(0, 2), user, order)
            for offset, order in enumerate(orders)
        ]
    return make_events(
        (user, order)
        for _, user, order in sorted(messages, key=lambda message: message[0])
    )


def make_events(messages) -> list[tuple]:
    """Build events one minute apart from ``(user, order)`` pairs. An order of None denotes a marker."""
    return [
        (
            user,
            seq,
            seq * MICROS_PER_MINUTE,
            order,
            None if order is None else f"<{seq}>",
        )
        for seq, (user, order) in enumerate(messages)
    ]


def replay_sequentially(
    events: list[tuple], ttl_micros: float = float("inf")
) -> tuple[list[tuple], list[tuple]]:
    """Replay events in the given order and return the recordings and the chunks still buffered."""
    buffer, last_marker_seq, recordings = {}, {}, []
    for event in events:
        user, seq, event_time, order, _ = event
        if order is not None:
            buffer[user, order] = event
            continue
        buffer = {
            key: chunk
            for key, chunk in buffer.items()
            if key[0] != user or event_time - chunk[2] <= ttl_micros
        }
        chunks = [
            buffer.pop(key)
            for key in takewhile(buffer.__contains__, ((user, n) for n in count()))
        ]
        carried_over = sum(chunk[1] < last_marker_seq.get(user, -1) for chunk in chunks)
        recordings.append(
            (
                seq,
                user,
                len(chunks),
                "".join(chunk[4] for chunk in chunks),
                carried_over,
            )
        )
        last_marker_seq[user] = seq
    return recordings, list(buffer.values())
