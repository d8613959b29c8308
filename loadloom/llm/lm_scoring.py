"""Language-model scoring with a weighted backoff automaton.

Each smoothed n-gram is an arc, and each context is a state whose failure arc points to the context
that is one word shorter (Allauzen, Mohri and Roark, 2003). The automaton for a full corpus is too
large for one machine, so each block of texts gets only its reachable states and arcs, with weights
from the global model, and is scored in a single left-to-right pass.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from loadloom.llm.kneser_ney import BLOCK_BYTES, OrderEstimates, smooth_corpus
from loadloom.llm.ngrams import END, TokenBlock

ROOT = 0
TOKENS_PER_LANE = 256

SCORE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("is_training", pa.bool_()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("train_tokens", pa.int64()),
        ("base_score", pa.float64()),
        ("score", pa.float64()),
    ]
)


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an n-gram model on the rows where ``is_training`` is true, and score all documents.

    To score one corpus against another, pass their union. Returns one row per input row:
    ``doc_id``, ``is_training``, ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen
    in training), ``train_tokens``, and the text's log10 probability under an add-one unigram model
    (``base_score``) and under the modified Kneser-Ney model (``score``).

    Null text is treated as empty and contains only the end token. A null ``is_training`` is treated
    as false. IDs may be null, duplicate rows are counted separately, and other columns are ignored.
    Texts are never truncated. Both scores are 0 if there is no training text, and empty input
    returns no rows.
    """
    corpus = smooth_corpus(documents, is_training, order, block_bytes)
    train_tokens = corpus.training_tokens
    add_one_total = train_tokens + corpus.tallies[0].types + 1

    def score_block(
        row: dict, block: TokenBlock, levels: list[OrderEstimates]
    ) -> pa.Table:
        unigram_counts = levels[0].plain
        automaton = BackoffAutomaton.of(block, levels)
        levels.clear()
        columns = {
            "doc_id": row["doc_ids"],
            "is_training": row["is_training"],
            "n_tokens": block.lengths(),
            "n_known": block.sum_by_text(np.minimum(unigram_counts, 1)),
            "train_tokens": np.full(len(row["doc_ids"]), train_tokens),
            "base_score": block.sum_by_text(
                np.log10((unigram_counts + 1) / add_one_total)
            ),
            "score": block.sum_by_text(automaton.traverse(block.tokens)),
        }
        return pa.table(columns, SCORE_SCHEMA)

    return corpus.map_blocks(score_block, SCORE_SCHEMA)


@dataclass(frozen=True)
class BackoffAutomaton:
    """Automaton with integer states, log10 weights and arcs keyed by ``state * labels + label``.

    The root represents the empty context and has an arc for every label, so backoff always
    terminates there. A state depends only on the last ``memory`` tokens.
    """

    labels: int
    memory: int
    arcs: pd.Index
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    @classmethod
    def of(cls, block: TokenBlock, levels: list[OrderEstimates]) -> "BackoffAutomaton":
        """Build states from n-grams below the highest order, and arcs from those seen in training.

        State IDs are based on the end position of the n-gram's first occurrence, which keeps
        consecutive states close in memory.
        """
        tokens = block.tokens
        num_labels = len(block.words)
        arcs = []
        failures = [(np.zeros(1), np.full(1, ROOT, np.int32))]
        suffix_states = target = np.full(len(tokens), ROOT, np.int32)
        for depth, level in enumerate(levels):
            ngrams = level.grams
            source = np.roll(suffix_states, 1)
            if depth < len(levels) - 1:
                states = ngrams.spread(ngrams.firsts()).astype(np.int32) + (
                    1 + depth * len(tokens)
                )
                failures.append((np.log10(level.backoff), suffix_states))
                is_context = level.seen & (tokens != END) if depth else level.seen
                suffix_states = states
                target = np.where(is_context, states, target)
            is_first = ngrams.at_firsts(np.ones(len(ngrams.keys), bool))
            positions = np.flatnonzero(is_first & level.seen if depth else is_first)
            keys = source[positions].astype(np.int64) * num_labels + tokens[positions]
            arcs.append(
                (keys, np.log10(level.probability[positions]), target[positions])
            )
        keys, *arc_columns = map(np.concatenate, zip(*arcs))
        failure_columns = map(np.concatenate, zip(*failures))
        return cls(
            num_labels, len(levels) - 1, pd.Index(keys), *arc_columns, *failure_columns
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Process the tokens from left to right and return each token's total transition weight.

        The stream is split into lanes that advance in lockstep so NumPy can vectorize the work.
        Each lane first consumes the preceding ``memory`` tokens to reach its correct start state.
        """
        padded = np.pad(
            tokens, (self.memory, -len(tokens) % TOKENS_PER_LANE), constant_values=END
        )
        lanes = sliding_window_view(padded, self.memory + TOKENS_PER_LANE)[
            ::TOKENS_PER_LANE
        ]
        state = np.full(len(lanes), ROOT, np.int64)
        weights = np.stack(
            [self._advance(state, label) for label in lanes.T.copy()], axis=1
        )
        return weights[:, self.memory :].ravel()[: len(tokens)]

    def _advance(self, state: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Advance each lane's ``state`` in place, backing off until an arc matches its label."""
        weight = np.zeros(len(state))
        pending = np.arange(len(state))
        while len(pending):
            arc = self.arcs.get_indexer(state[pending] * self.labels + label[pending])
            matched, arc, pending = pending[arc >= 0], arc[arc >= 0], pending[arc < 0]
            weight[matched] += self.arc_weight[arc]
            state[matched] = self.arc_target[arc]
            weight[pending] += self.failure_weight[state[pending]]
            state[pending] = self.failure_target[state[pending]]
        return weight
