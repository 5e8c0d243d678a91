"""Compact representation of the min-hashes of all sliding windows in a text.

In the Cartesian tree over the token hashes, each node is the minimum of its subtree, so all
subsequences of that subtree that include the node share one min-hash. Such a group is a *compact
window* (Peng, Wang and Deng, SIGMOD 2023). In a text of n tokens, only about 2n / w subtrees are
large enough for a window of w tokens, so there are far fewer rows than sliding windows.
"""

import numpy as np

# Break ties between equal tokens by hashed position, to keep the tree shallow for repetitive text.
_LOW_32_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(0x9E3779B1, -1, 2**32))


def compact_windows(
    hashes: np.ndarray, text_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traverse all texts' Cartesian trees level by level, pruning subtrees under ``width`` tokens.

    Return the nodes in text order, each with the first and last start position of the windows in
    which it is the minimum. These intervals cover every window start exactly once.
    """
    hashed_positions = (
        np.arange(len(hashes), dtype=np.uint64) * _HASH_MULTIPLIER & _LOW_32_MASK
    )
    sort_keys = np.append(hashes & ~_LOW_32_MASK | hashed_positions, np.uint64(0))
    subtrees = np.column_stack([text_offsets[:-1], text_offsets[1:]])
    nodes = [np.zeros((0, 3), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        minima = np.minimum.reduceat(sort_keys, subtrees.ravel())[::2]
        (left, right), root = subtrees.T, (
            minima * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK
        ).astype(np.int64)
        nodes.append(np.column_stack([left, root, right]))
        subtrees = np.column_stack([left, root, root + 1, right]).reshape(-1, 2)
    nodes = np.concatenate(nodes)
    left, root, right = nodes[nodes[:, 1].argsort()].T
    return root, np.maximum(left, root - width + 1), np.minimum(root, right - width)
