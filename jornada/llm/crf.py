"""A linear-chain conditional random field (CRF) with binary labels.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """A training sequence with the features, incoming edge type and label of each item."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights for label 1, and ``transitions[edge type][previous label][label]`` scores."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], edges: Sequence[int]
    ) -> list[int]:
        """Return the most likely labels using Viterbi decoding. The initial state is label 0, and ties resolve to 0."""
        scores, backpointers = (0.0, -np.inf), []
        for names, edge in zip(features, edges):
            transition = self.transitions[edge]
            best_prev = [
                int(scores[1] + transition[1][label] > scores[0] + transition[0][label])
                for label in (0, 1)
            ]
            emission = (0.0, sum(self.weights.get(name, 0.0) for name in names))
            scores = [
                scores[prev] + transition[prev][label] + emission[label]
                for label, prev in enumerate(best_prev)
            ]
            backpointers.append(best_prev)
        labels = [int(scores[1] > scores[0])]
        for best_prev in reversed(backpointers):
            labels.append(best_prev[labels[-1]])
        return labels[-2::-1] if backpointers else []


def fit_chains(
    chains: Sequence[Chain], n_edge_types: int, penalty: float = 1.0, steps: int = 120
) -> ChainModel:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with Adam. Chains must be non-empty."""
    items = [names for chain in chains for names in chain.features]
    feature_index = {
        name: index
        for index, name in enumerate(
            sorted({name for names in items for name in names})
        )
    }
    feature_ids = np.array([feature_index[name] for names in items for name in names])
    item_ids = np.repeat(np.arange(len(items)), [len(names) for names in items])
    edges = np.concatenate([chain.edges for chain in chains])
    labels = np.concatenate([chain.labels for chain in chains]).astype(int)
    positions = np.concatenate([np.arange(len(chain.edges)) for chain in chains])
    items_by_position = np.split(
        np.argsort(positions, kind="stable"), np.bincount(positions).cumsum()[:-1]
    )
    observed = np.zeros((len(items), 2, 2))
    observed[
        np.arange(len(items)), np.where(positions > 0, np.roll(labels, 1), 0), labels
    ] = 1

    parameters, first_moment, second_moment = np.zeros(
        (3, len(feature_index) + 4 * n_edge_types)
    )
    weights = parameters[: len(feature_index)]
    transitions = parameters[len(feature_index) :].reshape(-1, 2, 2)
    for step in range(1, steps + 1):
        potentials = transitions[edges]
        potentials[:, :, 1] += np.bincount(item_ids, weights[feature_ids], len(items))[
            :, None
        ]
        error = edge_marginals(np.exp(potentials), items_by_position) - observed
        feature_grad = np.bincount(feature_ids, error[:, :, 1].sum(axis=1)[item_ids])
        gradient = (
            np.append(
                feature_grad, np.eye(n_edge_types)[edges].T @ error.reshape(-1, 4)
            )
            + penalty * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rate = 0.3 * (1 - step / (steps + 1)) / np.sqrt(1 - 0.9**step)
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return ChainModel(dict(zip(feature_index, weights.tolist())), transitions.tolist())


def edge_marginals(
    potentials: np.ndarray, items_by_position: list[np.ndarray]
) -> np.ndarray:
    """Compute P(previous label, label) for every item using forward-backward, vectorised across chains.

    The chains are concatenated, and ``items_by_position[n]`` holds the index of each chain's n-th item.
    """
    alpha = np.tile([1.0, 0.0], (len(potentials), 1))
    beta = np.ones((len(potentials), 2))
    for item_ids in items_by_position[1:]:
        forward = np.einsum("ia,iab->ib", alpha[item_ids - 1], potentials[item_ids - 1])
        alpha[item_ids] = forward / forward.sum(axis=1, keepdims=True)
    for item_ids in items_by_position[:0:-1]:
        backward = np.einsum("iab,ib->ia", potentials[item_ids], beta[item_ids])
        beta[item_ids - 1] = backward / backward.sum(axis=1, keepdims=True)
    joint = alpha[:, :, None] * potentials * beta[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)
