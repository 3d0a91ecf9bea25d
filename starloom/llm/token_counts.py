"""Token counting with a unigram tokenizer (Kudo, 2018), using a trie to share dynamic programming results.

Texts are split into pre-tokens at boundaries that no vocabulary piece can span. Each chunk's
distinct pre-tokens are inserted into a trie, built level by level. Forward scores are computed
once per node and reused by all pre-tokens with that prefix; a terminal node holds the token count
of its pre-token. Counts are summed per document within each partition, so no text is shuffled.
"""

from __future__ import annotations

import math
from collections import deque
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starloom.llm.arrays import (
    sizes_to_offsets,
    run_ids,
    find_indices,
    concat_ranges,
    run_offsets,
    run_sums,
)
from starloom.llm.corpus import Columns, select_unique_records, map_chunks
from starloom.llm.words import code_points, string_bytes, strings_from_bytes

N_CODE_POINTS = 0x110000
# The first code points that take two, three and four bytes in UTF-8.
UTF8_STEPS = (0x80, 0x800, 0x10000)
# Subtracted from the lowest piece score for out-of-vocabulary characters, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
ROOT = 0
# Longer pre-tokens bypass the trie because they are too rare to amortise the fixed cost per level.
MAX_TRIE_DEPTH = 256


class ForwardScores(NamedTuple):
    """Per-prefix scores: the best segmentation's token count and log probability, and the log marginal over all."""

    n_tokens: np.ndarray
    log_probability: np.ndarray
    log_marginal: np.ndarray

    @classmethod
    def zeros(cls, size: int) -> ForwardScores:
        """Return zero-initialised scores, which represent empty prefixes."""
        return cls(np.zeros(size, np.int64), np.zeros(size), np.zeros(size))


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log probabilities, plus an automaton with one state per piece prefix.

    Edge ``i`` has the key ``state * N_CODE_POINTS + character`` and leads to state ``i + 1``. States
    that are not complete pieces score ``-inf``. ``joinable`` flags the byte pairs that occur in a piece.
    """

    pieces: dict[str, float]
    edges: np.ndarray
    piece_scores: np.ndarray
    unknown_score: float
    joinable: np.ndarray

    @classmethod
    def of(cls, pieces: dict[str, float]) -> UnigramVocabulary:
        """Build a vocabulary from pieces and their log probabilities."""
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        edges = [
            states[prefix[:-1]] * N_CODE_POINTS + ord(prefix[-1])
            for prefix in states
            if prefix
        ]
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for encoded in (list(piece.encode()) for piece in pieces):
            joinable[encoded[:-1], encoded[1:]] = True
        scores = [pieces.get(prefix, -np.inf) for prefix in states]
        return cls(
            pieces,
            np.array(edges),
            np.array(scores),
            min(pieces.values()) - UNKNOWN_PENALTY,
            joinable.ravel(),
        )

    def pretokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pre-tokens that can be segmented independently; return them with per-text offsets."""
        data, bounds = string_bytes(texts)
        is_split_point = np.ones(len(data) + 1, bool)
        is_split_point[1:-1] = ~self.joinable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)
        return strings_from_bytes(data, split_points), np.searchsorted(
            split_points, bounds
        )

    def forward_scores(self, pretokens: pa.Array) -> ForwardScores:
        """Compute each pre-token's forward scores, reusing the results for shared prefixes."""
        all_chars, offsets = code_points(pretokens)
        lengths = np.diff(offsets)
        terminals = np.zeros(len(pretokens), np.int64)
        nodes = ForwardScores.zeros(len(all_chars) + 1)
        level_start = 1
        # Sorting makes the strings under each trie node contiguous.
        active = pc.sort_indices(pretokens).to_numpy().astype(np.int64)
        active = active[lengths[active] <= MAX_TRIE_DEPTH]
        parents = np.zeros(len(active), np.int64)
        # Partial piece matches at each node of the current level: their automaton states and origin nodes.
        states = np.array([ROOT])
        origins = np.array([ROOT])
        match_offsets = np.array([0, 1])
        for depth in range(lengths[active].max(initial=0)):
            has_next_char = lengths[active] > depth
            active = active[has_next_char]
            parents = parents[has_next_char]
            chars = all_chars[offsets[active] + depth]
            runs = run_offsets(parents, chars)
            parents = parents[runs[:-1]]
            chars = chars[runs[:-1]]
            level_nodes = np.arange(level_start, level_start + len(chars))

            n_matches = np.diff(match_offsets)[parents]
            parent_matches = concat_ranges(match_offsets[parents], n_matches)
            bounds = sizes_to_offsets(n_matches)
            states = 1 + find_indices(
                self.edges,
                states[parent_matches] * N_CODE_POINTS + np.repeat(chars, n_matches),
            )
            origins = origins[parent_matches]
            for node_values, values in zip(
                nodes, self._relax(nodes, states, origins, bounds, chars), strict=True
            ):
                node_values[level_nodes] = values

            is_match = states != ROOT
            ends = np.cumsum(is_match)[bounds[1:] - 1]
            states = np.insert(states[is_match], ends, ROOT)
            origins = np.insert(origins[is_match], ends, level_nodes)
            match_offsets = np.append(0, ends + np.arange(1, len(ends) + 1))
            parents = run_ids(np.diff(runs))
            level_start = level_start + len(level_nodes)
            terminals[active] = level_nodes[parents]

        n_tokens, best, marginal = (values[terminals] for values in nodes)
        for index in np.flatnonzero(lengths > MAX_TRIE_DEPTH):
            n_tokens[index], best[index], marginal[index] = self._walk(
                pretokens[index].as_py()
            )
        return ForwardScores(n_tokens, best, marginal)

    def _relax(
        self,
        nodes: ForwardScores,
        states: np.ndarray,
        origins: np.ndarray,
        bounds: np.ndarray,
        chars: np.ndarray,
    ) -> ForwardScores:
        """Score new nodes from the pieces ending at each. A node's last match is its single-character match."""
        scores = self.piece_scores[states]
        token_counts = np.ones(len(states), np.int64)
        is_unknown = np.isneginf(scores[bounds[1:] - 1])
        scores[bounds[1:][is_unknown] - 1] = self.unknown_score
        token_counts[bounds[1:][is_unknown] - 1] += np.searchsorted(
            UTF8_STEPS, chars[is_unknown], side="right"
        )

        path_scores = nodes.log_probability[origins] + scores
        best = np.maximum.reduceat(path_scores, bounds[:-1])
        best_matches = np.flatnonzero(path_scores == np.repeat(best, np.diff(bounds)))
        longest_matches = best_matches[np.searchsorted(best_matches, bounds[:-1])]
        marginal = np.logaddexp.reduceat(
            nodes.log_marginal[origins] + scores, bounds[:-1]
        )
        return ForwardScores(
            nodes.n_tokens[origins[longest_matches]] + token_counts[longest_matches],
            best,
            marginal,
        )

    def _walk(self, pretoken: str) -> tuple[int, float, float]:
        """Run the forward recurrence on one pre-token without the trie, keeping only the most recent scores."""
        recent = deque([(0, 0.0, 0.0)], maxlen=max(map(len, self.pieces)))
        for end, char in enumerate(pretoken, 1):
            paths = []
            for length, (n_tokens, best, marginal) in zip(
                range(len(recent), 0, -1), recent, strict=True
            ):
                if (score := self.pieces.get(pretoken[end - length : end])) is not None:
                    paths.append((n_tokens + 1, best + score, marginal + score))
            if char not in self.pieces:
                (n_tokens, best, marginal), score = recent[-1], self.unknown_score
                paths.append(
                    (n_tokens + len(char.encode()), best + score, marginal + score)
                )
            max_marginal = max(path[2] for path in paths)
            marginal = max_marginal + math.log(
                sum(math.exp(path[2] - max_marginal) for path in paths)
            )
            recent.append((*max(paths, key=itemgetter(1))[:2], marginal))
        return recent[-1]


def piece_log_probabilities(tokenizer: SentencePieceProcessor) -> dict[str, float]:
    """Return the log probability of each non-special piece in the model.

    BPE models store ranks instead of probabilities, so those are converted using Zipf's law.
    """
    special_checks = (
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_byte,
        tokenizer.is_unused,
    )
    piece_ids = [
        i
        for i in range(len(tokenizer))
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array(tokenizer.get_score(piece_ids))
    if np.array_equal(scores, scores.round()):
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        scores = -np.log(ranks * (1 / ranks).sum())
    return dict(zip(tokenizer.id_to_piece(piece_ids), scores.tolist(), strict=True))


def count_tokens(documents: DataFrame, model_file: str | Path) -> DataFrame:
    """Count the tokens in each document's full text, using a SentencePiece model's normalisation and vocabulary.

    The result has ``doc_id``, ``n_pretokens``, the ``n_tokens`` and ``log_probability`` of the most
    probable segmentation (ties are broken by the longest final piece), and ``log_marginal`` over all
    segmentations. Out-of-vocabulary characters fall back to one token per UTF-8 byte. For BPE models,
    the counts only approximate those produced by the model's merge rules.

    Null or empty texts have zero tokens, and words of any length are counted exactly. Rows with a
    null id are dropped, and the rest are deduplicated by id.
    """
    model_proto = Path(model_file).read_bytes()
    vocabulary = UnigramVocabulary.of(
        piece_log_probabilities(SentencePieceProcessor(model_proto=model_proto))
    )

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        normalize = SentencePieceProcessor(model_proto=model_proto).normalize
        texts = pa.array(
            map(normalize, chunk["text"].fill_null("").to_pylist()), pa.large_string()
        )
        pretokens, offsets = vocabulary.pretokens(texts)
        encoded = pretokens.dictionary_encode()
        scores = vocabulary.forward_scores(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        doc_totals = {
            name: run_sums(values[indices], offsets)
            for name, values in scores._asdict().items()
        }
        return {
            "doc_id": chunk["doc_id"],
            "n_pretokens": np.diff(offsets),
            **doc_totals,
        }

    schema = "doc_id long, n_pretokens long, n_tokens long, log_probability double, log_marginal double"
    return map_chunks(
        select_unique_records(documents, "text"), count_chunk_tokens, schema
    )
