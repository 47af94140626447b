"""A deterministic finite automaton (DFA) accepting exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from one state that accepts any bytes and adds a gadget per merge (u, v):
every path u, v gets a shortcut arc uv, and arcs labelled u are redirected to a copy of their target
without the arc v. Arcs with the same label always share a target, and each state has arcs for most
labels, so the transition table stores one target per label and the missing label ranges per state.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

START_STATE = 0
# Target of an unreachable token, which has no arcs because earlier merges always consume its parts.
DEAD_STATE = -1

# Words are encoded in lockstep. Longer words would stall the batch, so they are encoded separately.
_LOCKSTEP_BYTES = 256


@dataclass(frozen=True, eq=False)
class TokenAutomaton:
    """A BPE tokenization DFA in which every state is accepting.

    Labels 0 to 255 are the bytes, and label 256 + i is the token produced by merge i.

    ``gaps[gap_offsets[s]:gap_offsets[s + 1]]`` holds alternating starts and ends of the
    ``column[label]`` ranges for which state s has no arc, each offset by ``s * (labels + 1)``.

    Token bytes (``spellings``) are indexed in a trie. Node n > 0 is reached by the edge
    ``trie_steps[n]``, encoded as 256 * parent + byte. ``trie_labels[n]`` is the longest token on
    the path to that node, and ``next_shorter[label]`` is the longest token that is a proper prefix
    of that label.
    """

    spellings: list[bytes]
    lengths: np.ndarray
    target: np.ndarray
    column: np.ndarray
    gap_offsets: np.ndarray
    gaps: np.ndarray
    trie_steps: np.ndarray
    trie_labels: np.ndarray
    next_shorter: np.ndarray

    @classmethod
    def compile(cls, merges: Sequence[tuple[bytes, bytes]]) -> Self:
        """Build the DFA from merges in priority order.

        Each merge must combine two existing tokens into a new one.
        """
        tokens = [bytes([byte]) for byte in range(256)]
        vocab = {token: label for label, token in enumerate(tokens)}
        pairs = []
        for left, right in merges:
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    f"merge {left!r} {right!r} must make a new token of earlier ones"
                )
            pairs.append((vocab[left], vocab[right]))
            vocab[left + right] = len(tokens)
            tokens.append(left + right)

        column, subtree_end = _assign_label_columns(pairs)
        target = [START_STATE] * 256
        gadgets = [(START_STATE, 0, 0)]
        for merged, (left, right) in enumerate(pairs, 256):
            # Shortcuts are only added alongside existing arcs, so a state without the arc v also
            # lacks every token that later merges extend from v. Their columns directly follow v's.
            gadgets.append((target[left], column[right], subtree_end[right]))
            target.append(target[right])
            target[left] = len(gadgets) - 1
            subtree_end[left] = column[merged]

        gadgets = np.array(gadgets)
        for merged, (pair, is_removed) in enumerate(
            zip(pairs, _find_already_removed_arcs(gadgets)), 256
        ):
            if is_removed or any(target[part] == DEAD_STATE for part in pair):
                target[merged] = DEAD_STATE
                del vocab[tokens[merged]]
        label_arrays = map(np.array, (list(map(len, tokens)), target, column))
        gaps = _flatten_gaps(gadgets, np.setdiff1d(target, DEAD_STATE), len(tokens))
        return cls(
            tokens, *label_arrays, *gaps, *_build_prefix_trie(vocab, len(tokens))
        )

    def has_arc(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        flat_indices = states * (len(self.column) + 1) + self.column[labels]
        return np.searchsorted(self.gaps, flat_indices, "right") % 2 == 0

    def accepts(self, labels: Sequence[int]) -> bool:
        states = np.append(START_STATE, self.target[labels])
        return DEAD_STATE not in states and self.has_arc(states[:-1], labels).all()

    def encode(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words given as bytes and offsets, returning token labels and per-word offsets.

        Uses greedy longest match with backtracking. Each prefix has only one accepted path, so no
        position is entered twice and the running time is linear in the word length.
        """
        label_by_end = np.full(len(codes) + 1, DEAD_STATE, np.int32)
        starts, stops = offsets[:-1], offsets[1:]
        is_long = stops - starts > _LOCKSTEP_BYTES
        is_short = (stops > starts) & ~is_long
        self._walk_together(codes, starts[is_short], stops[is_short], label_by_end)
        for start, stop in zip(starts[is_long], stops[is_long], strict=True):
            path = self._walk_alone(codes[start:stop].tobytes())
            label_by_end[start + np.cumsum(self.lengths[path])] = path
        ends = np.flatnonzero(label_by_end != DEAD_STATE)
        return label_by_end[ends], np.searchsorted(ends, offsets, "right")

    def _walk_together(
        self,
        codes: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        label_by_end: np.ndarray,
    ) -> None:
        pos = start.copy()
        label = self._longest_labels(codes, start, stop)
        while len(pos):
            valid = self.has_arc(
                np.where(pos == start, START_STATE, self.target[label_by_end[pos]]),
                label,
            )
            pos += self.lengths[label] * valid
            label_by_end[pos[valid]] = label[valid]

            active = np.flatnonzero(pos < stop)
            pos = pos[active]
            start = start[active]
            stop = stop[active]
            valid = valid[active]
            label = self.next_shorter[label[active]]
            label[valid] = self._longest_labels(codes, pos[valid], stop[valid])
            while len(backtracking := np.flatnonzero(label == DEAD_STATE)):
                prev_label = label_by_end[pos[backtracking]]
                label_by_end[pos[backtracking]] = DEAD_STATE
                pos[backtracking] -= self.lengths[prev_label]
                label[backtracking] = self.next_shorter[prev_label]

    def _longest_labels(
        self, codes: np.ndarray, pos: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        node = np.zeros(len(pos), np.int64)
        active = np.arange(len(pos))
        while len(active):
            edge = 256 * node[active] + codes[pos]
            child = np.searchsorted(self.trie_steps, edge, "right") - 1
            exists = self.trie_steps[child] == edge
            node[active[exists]] = child[exists]
            has_next = exists & (pos + 1 < stop[active])
            active, pos = active[has_next], pos[has_next] + 1
        return self.trie_labels[node]

    def _walk_alone(self, word: bytes) -> list[int]:
        size, stride = len(word), len(self.column) + 1
        all_suffixes = (
            np.frombuffer(word, np.uint8),
            np.arange(size),
            np.full(size, size),
        )
        longest = memoryview(self._longest_labels(*all_suffixes))
        shorter = self.next_shorter.data
        lengths = self.lengths.data
        target = self.target.data
        column = self.column.data
        gaps = self.gaps.data
        offsets = self.gap_offsets.data

        path, pos, label = [], 0, longest[0]
        while pos < size:
            state = target[path[-1]] if path else START_STATE
            if label == DEAD_STATE:
                pos -= lengths[path[-1]]
                label = shorter[path.pop()]
            elif (
                bisect_right(
                    gaps, state * stride + column[label], *offsets[state : state + 2]
                )
                % 2
            ):
                label = shorter[label]
            else:
                path.append(label)
                pos += lengths[label]
                label = longest[pos] if pos < size else DEAD_STATE
        return path


def _assign_label_columns(pairs: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Number labels in preorder, with each token a child of its left part, latest merges first.

    Returns each label's column and the exclusive end column of its subtree.
    """
    subtree_size = [1] * (256 + len(pairs))
    for merged in reversed(range(256, len(subtree_size))):
        subtree_size[pairs[merged - 256][0]] += subtree_size[merged]
    column = np.cumsum([0, *subtree_size[:255]]).tolist()
    free_end = [start + count for start, count in zip(column, subtree_size)]
    for merged, (left, _) in enumerate(pairs, 256):
        free_end.append(free_end[left])
        free_end[left] -= subtree_size[merged]
        column.append(free_end[left])
    return column, [
        start + count for start, count in zip(column, subtree_size, strict=True)
    ]


def _find_already_removed_arcs(gadgets: np.ndarray) -> list[bool]:
    """For each merge (u, v), return whether arc v was already removed from the state after u."""
    parent, gap_start, gap_stop = gadgets.T
    is_removed = np.zeros(len(gadgets), bool)
    states = np.arange(1, len(gadgets))
    ancestors = parent[1:]
    while len(states):
        column = gap_start[states]
        is_removed[
            states[(gap_start[ancestors] <= column) & (column < gap_stop[ancestors])]
        ] = True
        has_parent = ancestors != START_STATE
        states = states[has_parent]
        ancestors = parent[ancestors[has_parent]]
    return is_removed[1:].tolist()


def _flatten_gaps(
    gadgets: np.ndarray, live_states: np.ndarray, labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each reachable state's gap ranges with those of the ancestors it was copied from."""
    parent, gap_start, gap_stop = gadgets.T
    gap_batches = []
    for states in np.array_split(live_states, len(live_states) // 4096 + 1):
        starts, stops = [], []
        ancestors = states
        row_offset = states * (labels + 1)
        while len(ancestors):
            has_parent = ancestors != START_STATE
            ancestors = ancestors[has_parent]
            row_offset = row_offset[has_parent]
            starts.append(row_offset + gap_start[ancestors])
            stops.append(row_offset + gap_stop[ancestors])
            ancestors = parent[ancestors]
        starts = np.sort(np.concatenate(starts))
        stops = np.sort(np.concatenate(stops))
        is_new = starts > np.append(-1, stops)[:-1]
        gap_batches.append(
            np.column_stack([starts[is_new], stops[np.roll(is_new, -1)]]).ravel()
        )
    gaps = np.concatenate(gap_batches)
    return np.searchsorted(gaps, np.arange(len(gadgets) + 1) * (labels + 1)), gaps


def _build_prefix_trie(vocab: dict[bytes, int], labels: int) -> tuple[np.ndarray, ...]:
    """Build the trie arrays, numbering prefixes by length and then bytes to keep edges sorted."""
    prefixes = {token[:n] for token in vocab for n in range(1, len(token) + 1)}
    node_ids = {b"": 0}
    edges = [-1]
    longest = [DEAD_STATE]
    next_shorter = [DEAD_STATE] * labels
    for node, prefix in enumerate(sorted(sorted(prefixes), key=len), 1):
        node_ids[prefix], parent = node, node_ids[prefix[:-1]]
        edges.append(256 * parent + prefix[-1])
        longest.append(vocab.get(prefix, longest[parent]))
        if prefix in vocab:
            next_shorter[vocab[prefix]] = longest[parent]
    return np.array(edges), np.array(longest), np.array(next_shorter)
