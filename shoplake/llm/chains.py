"""Vectorized forward-backward algorithm for a batch of variable-length label sequences.

The sequences are concatenated and split into equal-length blocks, which NumPy processes in lockstep. A block that
starts mid-sequence needs the final message of the previous block, so the pass is repeated until those boundary
messages converge. The influence of distant positions decays, so two passes are almost always enough.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Scores this far below a position's maximum have negligible probability; clipping them prevents underflow to zero.
_SCORE_FLOOR = -25.0


class Posterior(NamedTuple):
    """Forward messages (``before``), potentials (``own``) and backward messages (``after``) by label and position."""

    before: np.ndarray
    own: np.ndarray
    after: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self.before * self.own * self.after
        return joint / joint.sum(axis=0)

    def transition_counts(
        self, transitions: np.ndarray, has_next: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each label transition. ``has_next`` marks positions with a successor."""
        left = (self.before * self.own)[:, :-1][:, has_next]
        right = (self.own * self.after)[:, 1:][:, has_next]
        factors = np.exp(transitions)
        return factors * ((left / (left * (factors @ right)).sum(axis=0)) @ right.T)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Run forward-backward over the sequences delimited by ``offsets``.

    ``scores[label, position]`` and ``transitions[from_label, to_label]`` are in log space.
    """
    unary = np.exp(np.maximum(scores - scores.max(axis=0), _SCORE_FLOOR))
    factors = np.exp(transitions)
    is_boundary = np.zeros(unary.shape[1] + 1, bool)
    is_boundary[offsets] = True
    backward = _forward_messages(unary[:, ::-1], factors.T, is_boundary[:0:-1])
    return Posterior(
        _forward_messages(unary, factors, is_boundary[:-1]), unary, backward[:, ::-1]
    )


def _forward_messages(
    unary: np.ndarray, factors: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position of each sequence, up to a scaling factor."""
    labels, positions = unary.shape
    steps = math.isqrt(positions // 4) + 1
    blocks = positions // steps + 1
    padding = (0, blocks * steps - positions)
    unary = (
        np.pad(unary, ((0, 0), padding), constant_values=1)
        .reshape(labels, blocks, steps)
        .transpose(2, 0, 1)
        .copy()
    )
    is_start = (
        np.pad(is_start, padding, constant_values=True).reshape(blocks, steps).T.copy()
    )
    messages = np.empty_like(unary)
    boundary_messages = np.ones((labels, blocks))
    for _ in range(blocks):
        message = boundary_messages
        for step in range(steps):
            messages[step] = np.where(is_start[step], 1, message)
            belief = messages[step] * unary[step]
            message = factors.T @ (belief / belief.sum(axis=0))
        prev_boundary_messages = boundary_messages
        boundary_messages = np.roll(message, 1, axis=1)
        if np.allclose(prev_boundary_messages, boundary_messages, rtol=1e-13, atol=0):
            break
    return messages.transpose(1, 2, 0).reshape(labels, -1)[:, :positions]
