"""A SentencePiece vocabulary and a segmentation lattice for subword sampling.

Pieces are stored as UTF-8 bytes, with the model's word boundary marker replaced by a space. A
literal marker character in the input therefore matches no piece and uses byte fallback, like any
unknown character. No normalisation is applied, so decoding is lossless.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from leadledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    strings_to_bytes,
    list_offsets,
    to_list_array,
    mix64,
    parent_indices,
)

_WORD_MARKER = "▁"


class Vocabulary:
    """A SentencePiece vocabulary stored as arrays, so that tasks do not need the model file.

    Unigram scores are log-probabilities. BPE scores are only ranks, which are converted to
    probabilities using Zipf's law. The model must have byte fallback.
    """

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            id_ for id_ in ids if not any(check(id_) for check in special_checks)
        ]
        byte_to_id = {
            int(model.id_to_piece(id_)[1:-1], 16): id_
            for id_ in ids
            if model.is_byte(id_)
        }
        if len(byte_to_id) < 256:
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot spell every text"
            )

        pieces = {
            id_: model.id_to_piece(id_).replace(_WORD_MARKER, " ") for id_ in normal_ids
        }
        piece_bytes = {id_: piece.encode() for id_, piece in pieces.items()}
        single_bytes = {id_: bytes([byte]) for byte, id_ in byte_to_id.items()}
        self.spellings = pa.array(
            [piece_bytes.get(id_) or single_bytes.get(id_, b"") for id_ in ids]
        )
        self.byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        self.is_character = np.array([len(pieces.get(id_, "")) == 1 for id_ in ids])
        self.log_probabilities = _log_probabilities(model, normal_ids)
        self._build_trie(piece_bytes)

    def _build_trie(self, piece_bytes: dict[int, bytes]) -> None:
        """Build a byte-level trie of the pieces.

        ``steps[256 * state + byte]`` is the next state, or 0 if there is no transition.
        ``endings[state]`` is the id of the piece that ends at that state, or -1.
        """
        transitions: dict[int, int] = {}
        terminal_ids: dict[int, int] = {}
        self.is_joined = np.zeros(1 << 16, bool)
        for id_, piece in piece_bytes.items():
            state = 0
            for byte in piece:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            terminal_ids[state] = id_
            self.is_joined[[256 * left + right for left, right in pairwise(piece)]] = (
                True
            )
        self._step_keys = np.array(list(transitions))
        self._steps: np.ndarray | None = None
        self.endings = np.full(len(transitions) + 1, -1, np.int32)
        self.endings[list(terminal_ids)] = list(terminal_ids.values())

    @property
    def steps(self) -> np.ndarray:
        """The trie's dense transition table. It is mostly zeros, so each task builds it lazily."""
        if self._steps is None:
            n_states = len(self.endings)
            self._steps = np.zeros(256 * n_states, np.min_scalar_type(n_states))
            self._steps[self._step_keys] = np.arange(1, n_states)
        return self._steps

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample piece ids for each text, weighted by (product of probabilities) ** ``alpha``.

        Each random value is a hash of the text's seed and a byte offset within it, so the result
        does not depend on the other texts. A null or empty text produces no ids.
        """
        non_null = texts.fill_null("")
        prefixed = pc.binary_join_element_wise("", non_null, " ")
        data, offsets = strings_to_bytes(
            pc.if_else(pc.equal(non_null, ""), "", prefixed)
        )

        # Split between bytes that are never adjacent in any piece. The resulting chunks are
        # independent and mostly repeated words, so deduplicate them before building the lattice.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.is_joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        text_seeds = mix64(seeds) - offsets[:-1].astype(np.uint64) * GOLDEN_RATIO_64
        chunk_seeds = text_seeds[parent_indices(np.searchsorted(boundaries, offsets))]
        lattice = _Lattice(self, chunks.dictionary, alpha)
        ids_by_last_byte = lattice.sample_backward(
            chunks.indices.to_numpy(), boundaries, chunk_seeds
        )
        last_bytes = np.flatnonzero(ids_by_last_byte >= 0)
        return to_list_array(
            ids_by_last_byte[last_bytes], np.searchsorted(last_bytes, offsets)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, skipping control, null and unknown ids."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        data, offsets = strings_to_bytes(
            self.spellings.take(pc.if_else(is_known, flat_ids, None))
        )
        buffers = [None, pa.py_buffer(offsets[list_offsets(ids)]), pa.py_buffer(data)]
        decoded = pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)
        stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


def _log_probabilities(
    model: SentencePieceProcessor, normal_ids: list[int]
) -> np.ndarray:
    scores = np.array([model.get_score(id_) for id_ in normal_ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores = np.log(weights / weights.sum())
    # Each byte fallback piece gets 1/256 of the rarest piece's probability.
    log_probs = np.full(model.get_piece_size(), scores.min() - math.log(256))
    log_probs[normal_ids] = scores
    return log_probs


class _Lattice:
    """A forward-filtered lattice of all segmentations of a batch of short byte strings (chunks).

    A node is a position in a chunk. Nodes are ordered by position and then by chunk, longest chunk
    first, so each step of the forward pass covers a contiguous slice of every array. The incoming
    edges of node ``n`` start at ``first_edge[n]``, longest piece first.
    """

    def __init__(self, vocabulary: Vocabulary, chunks: pa.Array, alpha: float) -> None:
        data, offsets = strings_to_bytes(chunks)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        self.levels = sizes_to_offsets(np.cumsum(np.bincount(sizes)[::-1])[::-1])
        self.last_node = self.levels[sizes] + ranks

        chunk_ids = parent_indices(offsets)
        depth = np.arange(len(data)) - offsets[chunk_ids]
        rank = ranks[chunk_ids]
        node_before = self.levels[depth] + rank
        node_after = self.levels[depth + 1] + rank
        matches = _find_piece_matches(vocabulary, data, sizes[chunk_ids] - depth)

        in_degrees = np.zeros(self.levels[-1], np.int64)
        edge_groups = []
        for size, starts, ids in reversed(matches):
            targets = node_after[starts + size - 1]
            slots = in_degrees[targets]
            in_degrees[targets] = slots + 1
            edge_groups.append((targets, slots, node_before[starts], ids, size))
        self.first_edge = sizes_to_offsets(in_degrees)
        self.source = np.empty(self.first_edge[-1], np.int64)
        self.piece, self.size = np.empty((2, len(self.source)), np.int32)
        for targets, slots, sources, ids, size in edge_groups:
            edges = self.first_edge[targets] + slots
            self.source[edges], self.piece[edges], self.size[edges] = sources, ids, size
        scores = alpha * vocabulary.log_probabilities[self.piece]
        self.chance = self._filter_forward(scores, in_degrees)

    def _filter_forward(self, scores: np.ndarray, in_degrees: np.ndarray) -> np.ndarray:
        """Run the forward pass and return each edge's probability given its target node."""
        log_totals = np.zeros(len(in_degrees))
        edge_probs = np.empty(len(scores))
        for low, high in pairwise(self.levels[1:].tolist()):
            edges = slice(self.first_edge[low], self.first_edge[high])
            nodes = np.repeat(np.arange(high - low), in_degrees[low:high])
            path_scores = log_totals[self.source[edges]] + scores[edges]
            max_scores = np.full(high - low, -np.inf)
            np.maximum.at(max_scores, nodes, path_scores)
            weights = np.exp(path_scores - max_scores[nodes])
            # The best path has weight 1. Nodes inside a character are unreachable and stay at -inf.
            sums = np.maximum(np.bincount(nodes, weights, high - low), 1)
            log_totals[low:high], edge_probs[edges] = (
                max_scores + np.log(sums),
                weights / sums[nodes],
            )
        # Each node's last edge absorbs any floating-point rounding error.
        edge_probs[self.first_edge[1:][in_degrees > 0] - 1] = np.inf
        return edge_probs

    def sample_backward(
        self, chunk_ids: np.ndarray, boundaries: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample one path per chunk and return the id of the piece ending at each byte, or -1."""
        sampled_ids = np.full(boundaries[-1], -1, np.int32)
        nodes = self.last_node[chunk_ids]
        ends = boundaries[1:] - 1
        while len(nodes):
            draws = (mix64(seeds + ends.view(np.uint64) * GOLDEN_RATIO_64) >> 11).view(
                np.int64
            ) / 2**53
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws >= self.chance[edges])
            while len(pending):
                draws[pending] -= self.chance[edges[pending]]
                edges[pending] += 1
                pending = pending[draws[pending] >= self.chance[edges[pending]]]
            sampled_ids[ends] = self.piece[edges]
            nodes = self.source[edges]
            ends = ends - self.size[edges]
            active = np.flatnonzero(nodes >= self.levels[1])
            nodes = nodes[active]
            ends = ends[active]
            seeds = seeds[active]
        return sampled_ids


def _find_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray, remaining: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Find all pieces that match within the ``remaining`` bytes at each position.

    Returns (size, start offsets, piece ids) tuples, ordered by size.
    """
    matches = []
    is_covered = np.zeros(len(data), bool)
    starts = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    size = 0
    while len(starts):
        states = vocabulary.steps[states << 8 | data[starts + size]].astype(np.int64)
        size += 1
        ids = vocabulary.endings[states]
        matched = np.flatnonzero(ids >= 0)
        match_starts, ids = starts[matched], ids[matched]
        matches.append((size, match_starts, ids))
        char_starts = match_starts[vocabulary.is_character[ids]]
        for offset in range(size):
            is_covered[char_starts + offset] = True
        active = np.flatnonzero((states > 0) & (remaining > size))
        starts = starts[active]
        states = states[active]
        remaining = remaining[active]
    fallback_starts = np.flatnonzero(~is_covered)
    return [(1, fallback_starts, vocabulary.byte_ids[data[fallback_starts]]), *matches]
