"""Grows a subtree within a single task using exact greedy split search."""

from dataclasses import dataclass

import numpy as np

from sensorgrid.models.trees.nodes import NULL_INDEX, MAX_TOP_NODES, make_leaves, pick

# Bits per field of a draw's packed sort key: node index, feature value rank and position.
_BITS = 21
# Features are evaluated in batches of about this many draws in total, to fit in the CPU cache.
_CACHED_DRAWS = 2**15


@dataclass(frozen=True)
class SplitRules:
    """The number of candidate features tried at a time, and the stopping criteria for splits."""

    n_offered: int
    min_leaf: int
    depth: int | None

    def allow(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are large and shallow enough to split."""
        within_depth = self.depth is None or nodes["depth"] < self.depth
        return (nodes["n_draws"] >= 2 * self.min_leaf) & within_depth


def between(below: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Return split thresholds: the midpoint, or `above` if no float lies between the values."""
    midpoint = below / 2 + above / 2
    return np.where(midpoint > below, midpoint, above)


class RankedSamples:
    """One task's samples, ranked once per feature and reused for every subtree the task grows."""

    def __init__(self, samples: np.ndarray) -> None:
        self._values = samples["values"]
        self._labels = samples["label"].copy()
        ranks = [np.unique(column, return_inverse=True)[1] for column in self._values.T]
        self._ranks = np.concatenate(ranks, dtype=np.int32)

    def grow(
        self,
        root: np.void,
        draws: np.ndarray,
        rules: SplitRules,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Grow the subtree at `root` level by level and return all of its nodes.

        `draws` holds sample indices and may contain duplicates.
        """
        if max(len(draws), len(self._labels)) >> _BITS:
            raise ValueError(f"a task cannot take {len(draws)} draws")
        sizes, levels = np.array([len(draws)]), []
        node_ids = root["node"]
        next_id = (root["node"] + 1) * MAX_TOP_NODES
        while len(sizes):
            level = make_leaves(len(sizes))
            level["tree"], level["part"], level["node"] = (
                root["tree"],
                root["node"],
                node_ids,
            )
            level["depth"], level["n_draws"] = root["depth"] + len(levels), sizes
            draws, n_left = self._split_level(level, draws, rules, rng)
            is_split = level["feature"] != NULL_INDEX
            draws = draws[np.repeat(is_split, sizes)]
            sizes = np.column_stack([n_left, sizes - n_left])[is_split].ravel()
            node_ids = next_id + np.arange(len(sizes))
            next_id = next_id + len(sizes)
            level["left"][is_split] = node_ids[::2]
            levels.append(level)
        return np.concatenate(levels)

    def _split_level(
        self,
        level: np.ndarray,
        draws: np.ndarray,
        rules: SplitRules,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Set the values and splits of a level's nodes in place.

        Returns the draws, with each node's left child first, and the size of each left child.
        """
        sizes = level["n_draws"]
        labels = self._labels[draws]
        draws = draws.copy()
        starts = np.cumsum(sizes) - sizes
        n_left = np.zeros(len(level), np.int64)
        min_label = np.minimum.reduceat(labels, starts)
        max_label = np.maximum.reduceat(labels, starts)
        level["value"] = np.clip(
            np.add.reduceat(labels, starts) / sizes, min_label, max_label
        )

        pending = (min_label < max_label) & rules.allow(level)
        n_features = self._values.shape[1]
        feature_order = rng.random((pending.sum(), n_features)).argsort(axis=1)
        for offset in range(0, n_features, rules.n_offered):
            if not len(feature_order):
                break
            nodes = np.flatnonzero(pending)
            positions = np.flatnonzero(np.repeat(pending, sizes))
            candidates = feature_order[:, offset : offset + rules.n_offered]
            draws[positions], feature, n_left[nodes], gain = self._best_splits(
                level[nodes], draws[positions], candidates, rules.min_leaf
            )
            level["feature"][nodes], level["gain"][nodes] = feature, gain
            pending[nodes], feature_order = (
                feature == NULL_INDEX,
                feature_order[feature == NULL_INDEX],
            )

        split_nodes = np.flatnonzero(level["feature"] != NULL_INDEX)
        right_starts = (starts + n_left)[split_nodes]
        feature = level["feature"][split_nodes]
        below = self._values[draws[right_starts - 1], feature]
        above = self._values[draws[right_starts], feature]
        level["threshold"][split_nodes] = between(below, above)
        return draws, n_left

    def _best_splits(
        self,
        nodes: np.ndarray,
        draws: np.ndarray,
        candidates: np.ndarray,
        min_leaf: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the draws sorted by each node's best feature, plus its feature, left size and gain.

        Working arrays have one row per candidate feature and one column per draw. Labels are centred
        on their node's mean, so one cumulative sum covers all nodes: it returns to 0 after each.
        """
        sizes = nodes["n_draws"]
        positions = np.arange(len(draws))
        node_index = np.repeat(np.arange(len(nodes)), sizes)
        starts = np.cumsum(sizes) - sizes
        n_left = positions - starts[node_index] + 1
        n_right = sizes[node_index] - n_left
        scale = (np.minimum(n_left, n_right) >= min_leaf) * (
            1 / n_left + 1 / n_right.clip(1)
        )
        residuals = self._labels[draws] - nodes["value"][node_index]
        base_keys = node_index << 2 * _BITS | positions

        shape = (candidates.shape[1], len(draws))
        batch_size = max(_CACHED_DRAWS // len(draws), 1)
        gains = np.empty(shape)
        order = np.empty(shape, np.int32)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(gains), batch_size)
        ):
            rank_offsets = candidates.T[batch] * len(self._labels)
            keys = pick(
                self._ranks, np.repeat(rank_offsets, sizes, axis=1) + draws
            ).astype(np.int64)
            keys <<= _BITS
            keys |= base_keys
            keys.sort(axis=1)
            order[batch] = batch_order = keys & (2**_BITS - 1)
            keys >>= _BITS
            batch_gains = pick(residuals, batch_order).cumsum(axis=1, out=gains[batch])
            np.square(batch_gains, out=batch_gains)
            # Keep zero-gain splits eligible, since their children may still have high-gain splits.
            batch_gains += 1e-200
            batch_gains *= scale
            batch_gains[:, :-1] *= keys[:, :-1] != keys[:, 1:]

        position_gains = gains.max(axis=0)
        best_gains = np.maximum.reduceat(position_gains, starts)
        best_positions = np.flatnonzero(position_gains == best_gains[node_index])
        best_positions = best_positions[best_positions.searchsorted(starts)]
        best_candidate = gains[:, best_positions].argmax(axis=0)
        feature = np.where(
            best_gains > 0,
            candidates[np.arange(len(nodes)), best_candidate],
            NULL_INDEX,
        )
        return (
            draws[order[best_candidate[node_index], positions]],
            feature,
            n_left[best_positions],
            best_gains,
        )
