"""Plan block transfers between shards by solving a minimum-cost flow in bytes and rounding it to whole blocks."""

from __future__ import annotations

import numpy as np


def min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow that routes all supply from senders (rows) to receivers (columns).

    Uses successive shortest paths, where each augmenting path may reroute earlier flow. Costs must be integers.
    """
    if supply.sum() > capacity.sum():
        raise ValueError("the capacities do not hold all bytes")
    supply = supply.copy()
    capacity = capacity.copy()
    flow = np.zeros(cost.shape, np.int64)
    while supply.any():
        distance, prev_sender, prev_receiver = _shortest_paths(
            supply > 0, flow > 0, cost
        )
        receivers = [np.where(capacity > 0, distance, np.inf).argmin()]
        senders = [prev_sender[receivers[0]]]
        while prev_receiver[senders[-1]] >= 0:
            receivers.append(prev_receiver[senders[-1]])
            senders.append(prev_sender[receivers[-1]])
        amount = min(
            capacity[receivers[0]],
            supply[senders[-1]],
            *flow[senders[:-1], receivers[1:]],
        )
        flow[senders, receivers] += amount
        flow[senders[:-1], receivers[1:]] -= amount
        capacity[receivers[0]] -= amount
        supply[senders[-1]] -= amount
    return flow


def _shortest_paths(
    has_supply: np.ndarray, has_flow: np.ndarray, cost: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run Bellman-Ford on the residual graph and return receiver distances and the predecessors on both sides."""
    sender_dist = np.where(has_supply, 0, np.inf)
    receiver_dist = np.full(cost.shape[1], np.inf)
    prev_receiver = np.full(cost.shape[0], -1)
    prev_sender = np.full(cost.shape[1], -1)
    while True:
        forward = sender_dist[:, None] + cost
        prev_sender = np.where(
            forward.min(axis=0) < receiver_dist, forward.argmin(axis=0), prev_sender
        )
        receiver_dist = forward.min(axis=0)
        backward = np.where(has_flow, receiver_dist - cost, np.inf)
        improved = backward.min(axis=1) < sender_dist
        if not improved.any():
            return receiver_dist, prev_sender, prev_receiver
        sender_dist[improved], prev_receiver[improved] = (
            backward.min(axis=1)[improved],
            backward.argmin(axis=1)[improved],
        )


def assign_blocks_to_shards(
    shards: np.ndarray,
    sizes: np.ndarray,
    capacities: np.ndarray,
    cost: np.ndarray | None = None,
) -> np.ndarray:
    """Return the new shard of each block, given its current shard and size. Blocks must be in file order.

    ``capacities`` covers existing and new shards, with 0 for a shard being removed. ``cost[a, b]`` is the
    cost of moving one byte from ``a`` to ``b``, 1 by default. Only data over capacity is moved, and adjacent
    blocks move together so that few files are touched. A shard stays over capacity only if none of its
    blocks can be moved without causing a larger excess at the destination.
    """
    excess = np.bincount(shards, sizes, len(capacities)).astype(np.int64) - capacities
    senders = np.flatnonzero(excess > 0)
    receivers = np.flatnonzero(excess < 0)
    edge_costs = (
        np.ones((len(senders), len(receivers)), int)
        if cost is None
        else cost[np.ix_(senders, receivers)]
    )
    flow = min_cost_flow(excess[senders], -excess[receivers], edge_costs)
    assignments = shards.copy()
    for sender, amounts in zip(senders, flow):
        blocks = np.flatnonzero(shards == sender)
        midpoints = np.cumsum(sizes[blocks]) - sizes[blocks] / 2
        assignments[blocks] = np.append(receivers, sender)[
            np.searchsorted(np.cumsum(amounts), midpoints)
        ]
    _rebalance_shards(assignments, sizes, capacities)
    return assignments


def _rebalance_shards(
    assignments: np.ndarray, sizes: np.ndarray, capacities: np.ndarray
) -> None:
    """Rebalance in place after rounding the flow to whole blocks. Each move lowers the sum of squared excesses."""
    excess = (
        np.bincount(assignments, sizes, len(capacities)).astype(np.int64) - capacities
    )
    active_shards = np.flatnonzero(capacities > 0)
    moved = True
    while moved:
        moved = False
        for sender in np.argsort(-excess, kind="stable")[
            : np.count_nonzero(excess > 0)
        ]:
            receiver = active_shards[excess[active_shards].argmin()]
            imbalance = excess[sender] - excess[receiver]
            blocks = np.flatnonzero((assignments == sender) & (sizes < imbalance))
            if len(blocks):
                block = blocks[np.abs(2 * sizes[blocks] - imbalance).argmin()]
                assignments[block], moved = receiver, True
                excess[[sender, receiver]] += -sizes[block], sizes[block]
