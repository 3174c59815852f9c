"""A skip-chain conditional random field (Sutton and McCallum, 2004), vectorised over the tokens of many documents.

Adjacent tokens form a linear chain, and skip edges connect distant mentions of the same entity. The resulting cycles
make exact inference intractable, so both training and prediction compute marginals with loopy belief propagation.

The mention with the strongest evidence is the lead and has a skip edge to every other mention (its followers), so the
evidence is not diluted as the number of mentions grows. Only the next strongest mention sends a message back, and only
if it has evidence of its own. The other edges are directed: those followers are conditioned on the lead's label,
because otherwise their sheer number would outweigh any evidence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskframe.llm.training import Adam

UNLABELLED = -1

# Larger edge weights could make products of messages underflow in single precision.
_MAX_EDGE_WEIGHT = 7.0
# Minimum token distance for a bidirectional skip edge. In a shorter cycle a belief would only reinforce itself.
_MIN_LOOP = 4
# Background probability at or above which a mention is treated as having no evidence of its own.
_BARE = 0.9


class Graph(NamedTuple):
    """Model input. ``features`` has one row of weight indices per feature template. ``known`` is each token's fixed
    label or ``UNLABELLED``; a fixed label also splits the chain, and label 0 is the background. ``earlier`` and
    ``later`` pair each mention with the next mention of the same entity, in token order and grouped by entity.
    """

    features: Sequence[np.ndarray]
    known: np.ndarray
    earlier: np.ndarray
    later: np.ndarray


class SkipEdges(NamedTuple):
    """Edges from ``leads`` to ``followers``, bidirectional where ``mutual``. A token has at most one incoming edge."""

    leads: np.ndarray = np.zeros(0, int)
    followers: np.ndarray = np.zeros(0, int)
    mutual: np.ndarray = np.zeros(0, bool)


class Beliefs(NamedTuple):
    """Each token's marginals and its final incoming messages along the chain and the skip edges."""

    marginals: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray
    from_mention: np.ndarray
    edges: SkipEdges


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF with log-potentials for feature-label pairs, adjacent label pairs and label pairs across skip edges.

    Messages that have not converged after ``sweeps`` sweeps are increasingly damped, so oscillating loops converge too.
    """

    emissions: np.ndarray
    transitions: np.ndarray
    skips: np.ndarray
    sweeps: int = 50

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Graph, np.ndarray]],
        n_features: int,
        n_labels: int,
        epochs: int,
        learning_rate: float = 0.15,
        penalty: float = 0.03,
    ) -> SkipChainCrf:
        """Fit a model to labelled graphs by maximising the L2-regularised conditional likelihood."""
        model = cls(
            *(
                np.zeros((n_rows, n_labels), np.float32)
                for n_rows in (n_features, n_labels, n_labels)
            )
        )
        parameters = (model.emissions, model.transitions, model.skips)
        optimiser = Adam(parameters)
        for epoch in range(epochs):
            for graph, labels in batches:
                grads = zip(model.gradients(graph, labels), parameters, strict=True)
                optimiser.step(
                    [grad + penalty * param for grad, param in grads],
                    learning_rate * (1 - epoch / epochs),
                )
                for edge_weights in parameters[1:]:
                    edge_weights.clip(
                        -_MAX_EDGE_WEIGHT, _MAX_EDGE_WEIGHT, out=edge_weights
                    )
        return model

    def infer(self, graph: Graph, labels: np.ndarray | None = None) -> Beliefs:
        """Run belief propagation on the chain alone to choose the lead mentions, then again with the skip edges.

        During training, directed edges are conditioned on the true ``labels`` of their leads.
        """
        unary = self._potentials(graph)
        from_left, from_right, from_mention = messages = np.ones(
            (3, *unary.shape), unary.dtype
        )
        self._settle(unary, messages, np.arange(len(unary)), SkipEdges())
        edges = active_edges = _build_skip_edges(
            graph, _normalise_rows(unary * from_left * from_right)[:, 0]
        )
        if labels is not None:
            leads, followers, mutual = edges
            from_mention[followers[~mutual]] = _normalise_rows(np.exp(self.skips))[
                labels[leads[~mutual]]
            ]
            active_edges = SkipEdges(*(column[mutual] for column in edges))
        self._settle(
            unary, messages, np.append(edges.leads, edges.followers), active_edges
        )
        return Beliefs(
            _normalise_rows(unary * from_mention * from_left * from_right),
            *messages,
            edges,
        )

    def gradients(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood: expected minus observed feature counts."""
        marginals, from_left, from_right, from_mention, (leads, followers, mutual) = (
            self.infer(graph, labels)
        )
        one_hot = np.eye(len(self.skips), dtype=marginals.dtype)[labels]

        def compute_edge_grad(
            weights: np.ndarray, src, to_src: np.ndarray, dst, to_dst: np.ndarray
        ) -> np.ndarray:
            src_belief = marginals[src] / to_src
            dst_belief = marginals[dst] / to_dst
            potential = np.exp(weights)
            normaliser = ((src_belief @ potential) * dst_belief).sum(
                axis=1, keepdims=True
            )
            return (src_belief / normaliser).T @ dst_belief * potential - one_hot[
                src
            ].T @ one_hot[dst]

        features = np.concatenate(graph.features)
        errors = np.tile((marginals - one_hot).T, len(graph.features))
        src = leads[mutual]
        dst = followers[mutual]
        directed_dst = followers[~mutual]
        skip_grad = compute_edge_grad(
            self.skips, src, from_mention[src], dst, from_mention[dst]
        )
        skip_grad += one_hot[leads[~mutual]].T @ (
            marginals[directed_dst] - one_hot[directed_dst]
        )
        return (
            np.column_stack(
                [np.bincount(features, error, len(self.emissions)) for error in errors]
            ),
            compute_edge_grad(
                self.transitions,
                slice(None, -1),
                from_right[:-1],
                slice(1, None),
                from_left[1:],
            ),
            (skip_grad + skip_grad.T) / 2,
        )

    def _settle(
        self,
        unary: np.ndarray,
        messages: np.ndarray,
        initial_tokens: np.ndarray,
        edges: SkipEdges,
    ) -> None:
        """Update ``messages`` in place until convergence. After ``initial_tokens``, only tokens whose incoming messages
        changed send again, so each document takes as many sweeps as it needs, independently of the others.
        """
        from_left, from_right, from_mention = messages
        chain = np.exp(self.transitions)
        skip = np.exp(self.skips)
        tolerance = np.sqrt(np.finfo(unary.dtype).eps)
        is_active, ones, sweep = (
            np.zeros(len(unary), bool),
            np.ones(unary.shape[1], unary.dtype),
            0,
        )

        def belief(
            tokens: np.ndarray, messages_a: np.ndarray, messages_b: np.ndarray
        ) -> np.ndarray:
            return (
                unary.take(tokens, axis=0)
                * messages_a.take(tokens, axis=0)
                * messages_b.take(tokens, axis=0)
            )

        def update(incoming: np.ndarray, tokens: np.ndarray, new: np.ndarray) -> None:
            old = incoming.take(tokens, axis=0)
            if sweep > self.sweeps:
                new = old * (new / old) ** (self.sweeps / sweep)
            changed = np.flatnonzero(
                np.abs(new / old - 1) @ ones > tolerance * len(ones)
            )
            incoming[tokens[changed]] = new.take(changed, axis=0)
            is_active[tokens[changed]] = True

        is_active[initial_tokens] = True
        while is_active.any():
            rightward = np.flatnonzero(is_active[:-1])
            leftward = np.flatnonzero(is_active[1:]) + 1
            edge_mask = is_active[edges.leads] | is_active[edges.followers]
            is_active[:], sweep = False, sweep + 1
            update(
                from_left,
                rightward + 1,
                _compute_message(belief(rightward, from_left, from_mention), chain),
            )
            update(
                from_right,
                leftward - 1,
                _compute_message(belief(leftward, from_right, from_mention), chain.T),
            )
            if edge_mask.any():
                leads, followers, mutual = (column[edge_mask] for column in edges)
                reverse_messages = _compute_message(
                    belief(followers, from_left, from_right), skip.T
                )
                update(from_mention, leads[mutual], reverse_messages[mutual])
                # On directed edges, dividing by the unsent reverse message holds the lead's marginals fixed.
                scale = np.where(
                    mutual[:, None], 1, from_mention[leads] / reverse_messages
                )
                update(
                    from_mention,
                    followers,
                    _compute_message(
                        belief(leads, from_left, from_right) * scale, skip
                    ),
                )

    def _potentials(self, graph: Graph) -> np.ndarray:
        scores = np.zeros((len(graph.known), len(self.skips)), self.emissions.dtype)
        for feature_ids in graph.features:
            scores += self.emissions.take(feature_ids, axis=0)
        potentials = _normalise_rows(np.exp(scores.clip(-40, 40)))
        labelled = np.flatnonzero(graph.known != UNLABELLED)
        potentials[labelled] = np.eye(len(self.skips))[graph.known[labelled]]
        return potentials


def _build_skip_edges(graph: Graph, background_prob: np.ndarray) -> SkipEdges:
    """For each entity, connect the mention with the lowest ``background_prob`` to every other mention."""
    is_first = graph.earlier != np.append(-1, graph.later)[:-1]
    entities = np.cumsum(is_first) - 1
    mentions = np.append(graph.earlier[is_first], graph.later)
    entities = np.append(entities[is_first], entities)
    order = np.lexsort((mentions, background_prob[mentions], entities))
    mentions = mentions[order]
    entities = entities[order]
    is_lead = np.diff(entities, prepend=-1) != 0
    followers = mentions[~is_lead]
    entities = entities[~is_lead]
    leads = mentions[is_lead][entities]
    eligible = np.flatnonzero(
        (np.abs(followers - leads) >= _MIN_LOOP) & (background_prob[followers] < _BARE)
    )
    mutual = np.zeros(len(leads), bool)
    mutual[eligible] = np.diff(entities[eligible], prepend=-1) != 0
    return SkipEdges(leads, followers, mutual)


def _compute_message(sender_belief: np.ndarray, potential: np.ndarray) -> np.ndarray:
    return _normalise_rows(sender_belief @ potential)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to sum to 1. For short rows a matrix product is many times faster than ``sum``."""
    return matrix / (matrix @ np.ones((matrix.shape[1],) * 2, matrix.dtype))
