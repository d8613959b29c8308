"""A SentencePiece BPE model stored as lookup arrays, with vectorized symbol merging."""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
# The marker SentencePiece uses to represent a space.
SPACE_MARK = "▁"
NO_PAIR = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceModel:
    """BPE lookup tables. A symbol is a piece id, or ``~code_point`` if out of vocabulary.

    ``pairs`` holds the key ``left << 32 | right`` for any two pieces that merge into a third.
    ``pair_rank`` and ``pair_result`` are aligned with it and end with a sentinel entry for all
    other pairs. ``neighbours`` uses the same key format for characters that are adjacent in some
    piece. A long run of spaces splits into pieces of length ``space_run``.
    """

    surfaces: list[bytes]
    is_control: np.ndarray
    is_byte: np.ndarray
    byte_ids: np.ndarray
    begin_id: int
    end_id: int
    unknown_id: int
    characters: pd.Series
    pairs: pd.Index
    pair_rank: np.ndarray
    pair_result: np.ndarray
    neighbours: pd.Index
    space_run: int

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, by default :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``.

        It must be a BPE model with byte fallback and BOS and EOS ids that applies no normalization,
        adds a dummy prefix space, and starts a new piece at the space after a word.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        sp = SentencePieceProcessor(model_file=path)
        ids = list(range(sp.get_piece_size()))
        is_control = np.array(sp.is_control(ids))
        is_byte = np.array(sp.is_byte(ids))
        pieces = [piece.replace(SPACE_MARK, " ") for piece in sp.id_to_piece(ids)]
        is_special = is_control | is_byte | sp.is_unknown(ids)
        vocab = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(~is_special).tolist()
        }
        _validate_supported_model(sp, vocab, is_byte)

        byte_ids = np.array(
            [sp.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )
        surfaces = [
            b"" if control else text.encode()
            for text, control in zip(pieces, is_control)
        ]
        surfaces[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        for value, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([value])

        merges = [
            (vocab[piece[:i]] << 32 | vocab[piece[i:]], piece_id)
            for piece, piece_id in vocab.items()
            for i in range(1, len(piece))
            if piece[:i] in vocab and piece[i:] in vocab
        ]
        pairs, merged_ids = np.array(merges).T
        ranks = np.unique(-np.array(sp.get_score(ids)), return_inverse=True)[1]
        adjacent = {pair for piece in vocab for pair in pairwise(piece)}
        neighbours = [
            vocab[a] << 32 | vocab[b] for a, b in adjacent if {a, b} <= vocab.keys()
        ]
        return cls(
            surfaces=surfaces,
            is_control=is_control,
            is_byte=is_byte,
            byte_ids=byte_ids,
            begin_id=sp.bos_id(),
            end_id=sp.eos_id(),
            unknown_id=sp.unk_id(),
            characters=pd.Series(
                {ord(text): n for text, n in vocab.items() if len(text) == 1}
            ),
            pairs=pd.Index(pairs),
            pair_rank=np.append(ranks[merged_ids], NO_PAIR),
            pair_result=np.append(merged_ids, -1).astype(np.int32),
            neighbours=pd.Index(sorted(neighbours)),
            space_run=_max_space_run_length(sp),
        )

    def symbols(self, text: str) -> np.ndarray:
        """Map each character to its symbol."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        idx = self.characters.index.get_indexer(code_points)
        return np.where(idx >= 0, self.characters.to_numpy()[idx], ~code_points).astype(
            np.int32
        )

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to consecutive words of the given lengths; return symbols and word indices."""
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        is_start = self._cuts(symbols, word_ids, lengths)
        segment_ids = np.cumsum(is_start, dtype=np.int32) - 1
        symbols, segment_ids = map(
            np.concatenate, zip(*self._merge_in_rounds(symbols, segment_ids))
        )
        sort_order = np.argsort(segment_ids, kind="stable")
        return symbols[sort_order], word_ids[is_start][segment_ids[sort_order]]

    def _cuts(
        self, symbols: np.ndarray, word_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Flag the symbols guaranteed to start a piece, splitting words into short segments."""
        run_len = self.space_run
        pos = np.arange(len(symbols)) - (np.cumsum(lengths) - lengths)[word_ids]
        is_start = pos == 0
        is_start[1:] |= (
            self.neighbours.get_indexer(_pack_pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        in_long_run = (symbols[run_len:] == self.characters[ord(" ")]) & (
            pos[run_len:] >= run_len
        )
        is_start[:-run_len] |= in_long_run & (pos[:-run_len] % run_len == 0)
        return is_start

    def _pairs_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(_pack_pair_keys(left, right)).astype(np.int32)

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple]:
        """Merge every word's best-ranked pair in each round, left to right, until none remain."""
        finished = [(symbols[:0], word_ids[:0])]
        pair_ids = np.full(len(symbols), -1, np.int32)
        stale = np.arange(len(symbols))
        while len(symbols):
            pair_ids[stale] = -1
            stale = stale[stale < len(symbols) - 1]
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            pair_ids[stale] = self._pairs_of(symbols[stale], symbols[stale + 1])

            rank = self.pair_rank[pair_ids]
            starts = np.flatnonzero(np.diff(word_ids, prepend=np.int32(-1)))
            best_rank = np.repeat(
                np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word_ids))
            )
            is_active = best_rank != NO_PAIR
            merge_pos = self._undisturbed(
                np.flatnonzero(is_active & (rank == best_rank)),
                symbols,
                word_ids,
                pair_ids,
            )
            finished.append((symbols[~is_active], word_ids[~is_active]))

            symbols[merge_pos] = self.pair_result[pair_ids[merge_pos]]
            is_active[merge_pos + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_pos] = is_stale[np.maximum(merge_pos - 1, 0)] = True
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            pair_ids = pair_ids[active]
            stale = np.flatnonzero(is_stale[active])
        return finished

    def _undisturbed(
        self,
        positions: np.ndarray,
        symbols: np.ndarray,
        word_ids: np.ndarray,
        pair_ids: np.ndarray,
    ) -> np.ndarray:
        """Filter each word's best-ranked positions to those that sequential BPE would merge next.

        Among overlapping pairs, every other one is kept. A word's merges stop after the first one
        that creates a pair of equal or better rank.
        """
        positions = positions[
            (positions - _carried(positions, np.diff(positions, prepend=-2) > 1)) % 2
            == 0
        ]
        is_first = np.diff(word_ids[positions], prepend=-1) != 0
        non_last_idx = np.flatnonzero(~is_first[1:])
        curr = positions[non_last_idx]
        prev = positions[non_last_idx - 1]
        merged = self.pair_result[pair_ids[curr]]
        left = np.where(
            prev == curr - 2, self.pair_result[pair_ids[prev]], symbols[curr - 1]
        )
        new_pairs = [
            self._pairs_of(left, merged),
            self._pairs_of(merged, symbols[curr + 2]),
        ]
        is_preempted = np.zeros(len(positions), bool)
        is_preempted[non_last_idx + 1] = (
            self.pair_rank[new_pairs].min(axis=0) <= self.pair_rank[pair_ids[curr]]
        )
        preempted_counts = np.cumsum(is_preempted)
        return positions[preempted_counts == _carried(preempted_counts, is_first)]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _carried(values: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Forward-fill the first value of each group. ``values`` must be non-decreasing."""
    return np.maximum.accumulate(np.where(is_first, values, 0))


def _max_space_run_length(sp: SentencePieceProcessor) -> int:
    return len(sp.encode(" " * 1000, out_type=str)[0])


def _validate_supported_model(
    sp: SentencePieceProcessor, vocab: dict[str, int], is_byte: np.ndarray
) -> None:
    probe = " ﬁ  Ａ\t"
    run_len = _max_space_run_length(sp)
    encoded = sp.encode([f"{' ' * length}a" for length in range(run_len, 3 * run_len)])
    if (
        is_byte.sum() != 256
        or min(sp.bos_id(), sp.eos_id()) < 0
        or sp.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
        or any(" " in piece.lstrip(" ") for piece in vocab)
        or any(sp.get_score(piece_id) % 1 for piece_id in vocab.values())
        or any(
            longer[1:] != shorter for shorter, longer in zip(encoded, encoded[run_len:])
        )
    ):
        raise ValueError(
            "expected a BPE model with byte fallback that leaves text unnormalized"
        )
