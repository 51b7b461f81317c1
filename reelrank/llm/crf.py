"""A skip-chain conditional random field (Sutton and McCallum, 2004), using loopy belief propagation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelrank.llm.adam import Adam

NUM_SWEEPS = 10
DAMPING = 0.2
CHAIN, SKIP = range(2)


class FeatureGraph(NamedTuple):
    """Feature ids with shape (template, node), and the source and destination nodes for each edge type.

    Within an edge type, a node is the source of at most one edge and the destination of at most one.
    """

    features: np.ndarray
    edges: tuple[tuple[np.ndarray, np.ndarray], ...]


class CrfModel(NamedTuple):
    """Log potentials: unary ``weights`` per label and feature, and pairwise ``couplings`` per edge type."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, graph: FeatureGraph) -> np.ndarray:
        """Return beliefs by label and node. The sweep count is fixed, so disconnected components are independent."""
        return self._propagate(graph)[0]

    def decode(
        self, graph: FeatureGraph, group_ids: np.ndarray, min_belief: float
    ) -> np.ndarray:
        """Predict each node's label, or 0 if no other label reaches ``min_belief``.

        A long path of skip edges can reinforce a spurious label or attenuate a correct one. A group of nodes
        connected by skip edges (``group_ids``) therefore keeps its labels only if at least one member gets the same
        label from chain edges alone. The most confident member then sends its message directly to the unlabelled
        members, and belief propagation is rerun.
        """
        empty = np.zeros(0, np.int64)
        chain_labels = self.marginals(
            graph._replace(edges=(graph.edges[CHAIN], (empty, empty)))
        ).argmax(axis=0)
        beliefs = self.marginals(graph)
        labels = (beliefs >= min_belief).argmax(axis=0)
        labels *= np.isin(group_ids, group_ids[(labels > 0) & (labels == chain_labels)])

        by_confidence = np.lexsort((-beliefs[1:].max(axis=0), group_ids))
        group_labels = labels[
            by_confidence[np.searchsorted(group_ids[by_confidence], group_ids)]
        ]
        uncertain = (labels == 0) & (group_labels > 0)
        if uncertain.any():
            beliefs, _ = self._propagate(
                graph, self.couplings[SKIP, group_labels].T * uncertain
            )
            labels[uncertain] = (beliefs[:, uncertain] >= min_belief).argmax(axis=0)
        return labels

    def gradients(self, graph: FeatureGraph, labels: np.ndarray) -> CrfModel:
        """Return the gradient of the negative log likelihood: expected counts minus observed counts."""
        n_labels, n_features = self.weights.shape
        beliefs, cavities = self._propagate(graph)
        beliefs[labels, np.arange(len(labels))] -= 1
        feature_ids = graph.features.ravel()
        n_templates = len(graph.features)
        weight_grads = [
            np.bincount(feature_ids, np.tile(errors, n_templates), n_features)
            for errors in beliefs
        ]
        coupling_grads = []
        for (src, dst), potential, (src_cavity, dst_cavity) in zip(
            graph.edges, np.exp(self.couplings), cavities
        ):
            totals = (src_cavity * (potential @ dst_cavity)).sum(axis=0)
            observed = np.bincount(
                labels[src] * n_labels + labels[dst], minlength=n_labels**2
            )
            coupling_grads.append(
                potential * ((src_cavity / totals) @ dst_cavity.T)
                - observed.reshape(n_labels, n_labels)
            )
        return CrfModel(np.stack(weight_grads), np.stack(coupling_grads))

    def _propagate(
        self, graph: FeatureGraph, extra_messages: np.ndarray | int = 0
    ) -> tuple[np.ndarray, list[list[np.ndarray]]]:
        """Return node beliefs and cavity beliefs (each edge endpoint's belief excluding that edge's message)."""
        unary = extra_messages + sum(
            self.weights.take(feature_ids, axis=1) for feature_ids in graph.features
        )
        messages = [
            [np.zeros((len(unary), len(nodes)), unary.dtype) for nodes in endpoints]
            for endpoints in graph.edges
        ]

        def compute_cavities(log_beliefs: np.ndarray) -> list[list[np.ndarray]]:
            return [
                [
                    _softmax(log_beliefs.take(nodes, axis=1) - message)
                    for nodes, message in zip(endpoints, incoming)
                ]
                for endpoints, incoming in zip(graph.edges, messages)
            ]

        log_beliefs = unary
        for _ in range(NUM_SWEEPS):
            cavities, log_beliefs = compute_cavities(log_beliefs), unary.copy()
            for endpoints, incoming, potential, cavity in zip(
                graph.edges, messages, np.exp(self.couplings), cavities
            ):
                for nodes, message, new_message in zip(
                    endpoints,
                    incoming,
                    (potential @ cavity[1], potential.T @ cavity[0]),
                ):
                    message += (1 - DAMPING) * (np.log(new_message) - message)
                    log_beliefs[:, nodes] += message
        return _softmax(log_beliefs), compute_cavities(log_beliefs)


def train_crf(
    graph: FeatureGraph,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    steps: int,
    l2: float,
) -> CrfModel:
    """Maximise the L2-regularised likelihood of ``labels``, approximating the marginals with beliefs."""
    shapes = ((n_labels, n_features), (len(graph.edges), n_labels, n_labels))
    model = CrfModel(*(np.zeros(shape, np.float32) for shape in shapes))
    optimiser = Adam(model, rate=0.2, steps=steps)
    for _ in range(steps):
        optimiser.descend(
            [
                grad + l2 * param
                for grad, param in zip(model.gradients(graph, labels), model)
            ]
        )
    return model


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
