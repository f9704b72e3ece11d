"""A tree-structured conditional random field, with exact marginals by sum-product message passing.

A node's features determine the log potential of each (parent state, node state) pair. Roots are treated
as having a parent in state 0. Computation is vectorized across all trees, one depth level at a time.
"""

from __future__ import annotations

import numpy as np

from linkloom.llm.optimize import minimize


class Trees:
    """A forest defined by each node's parent index (ignored for roots) and depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def marginals(self, log_potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Return pairwise marginals and the log partition function for `log_potentials[parent state, state, node]`."""
        num_states = len(log_potentials)
        # Upward pass: each node sends its parent the log score of its subtree for each parent state.
        child_messages = np.zeros(log_potentials.shape[1:])
        conditionals = []
        for depth, nodes in reversed(list(enumerate(self.levels))):
            log_joint = log_potentials.take(nodes, axis=2) + child_messages.take(
                nodes, axis=1
            )
            max_log_joint = log_joint.max(axis=1, keepdims=True)
            scaled = np.exp(log_joint - max_log_joint)
            normalizer = scaled.sum(axis=1, keepdims=True)
            conditionals.append(scaled / normalizer)
            messages = (max_log_joint + np.log(normalizer))[:, 0]
            for state in range(num_states if depth else 0):
                np.add.at(child_messages[state], self.parents[nodes], messages[state])

        # Downward pass: multiply each node's conditional distribution by its parent's belief.
        pair_marginals = np.empty_like(log_potentials)
        beliefs = np.empty_like(child_messages)
        for depth, (nodes, conditional) in enumerate(
            zip(self.levels, reversed(conditionals), strict=True)
        ):
            parent_beliefs = (
                beliefs.take(self.parents[nodes], axis=1)
                if depth
                else np.eye(num_states)[:, :1]
            )
            pair_marginals[:, :, nodes] = level_marginals = (
                conditional * parent_beliefs[:, None]
            )
            beliefs[:, nodes] = level_marginals.sum(axis=0)
        return pair_marginals, messages[0].sum()


def compute_potentials(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum `weights[parent state, state, feature value]` over each node's row of `features`."""
    return sum(weights.take(column, axis=2) for column in features.T)


def fit_weights(
    trees: Trees,
    features: np.ndarray,
    labels: np.ndarray,
    num_states: int,
    num_values: int,
    l2_penalty: float,
    max_steps: int,
) -> np.ndarray:
    """Fit weights that maximize the L2-regularized log-likelihood of `labels`.

    Each weight is the sum of a pairwise term and a unary term for the node's own state, which
    lets a feature generalize to parent states with which it was rarely observed.
    """
    patterns, pattern_ids = np.unique(features, axis=0, return_inverse=True)
    multi_hot = np.zeros((len(patterns), num_values))
    np.put_along_axis(multi_hot, patterns, 1, axis=1)
    parent_labels = labels[trees.parents]
    parent_labels[trees.levels[0]] = 0
    observed = parent_labels, labels, np.arange(len(labels))

    def unpack_weights(params: np.ndarray) -> np.ndarray:
        terms = params.reshape(num_states + 1, num_states, num_values)
        return terms[:-1] + terms[-1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_potentials = compute_potentials(unpack_weights(params), patterns).take(
            pattern_ids, axis=2
        )
        residuals, log_partition = trees.marginals(log_potentials)
        residuals[observed] -= 1
        pattern_grad = np.array(
            [
                np.bincount(pattern_ids, row)
                for row in residuals.reshape(num_states * num_states, -1)
            ]
        )
        pairwise_grad = (pattern_grad @ multi_hot).reshape(
            num_states, num_states, num_values
        )
        gradient = np.append(pairwise_grad, pairwise_grad.sum(axis=0))
        return (
            log_partition
            - log_potentials[observed].sum()
            + l2_penalty * params @ params / 2,
            gradient + l2_penalty * params,
        )

    return unpack_weights(
        minimize(
            objective,
            (num_states + 1) * num_states * num_values,
            max_steps,
            tolerance=1e-4,
        )
    )
