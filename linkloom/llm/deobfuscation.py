"""Text deobfuscation with a noisy channel model: Viterbi decoding under a character trigram language model.

Each character of a text is a slot in a lattice, with one arc per candidate decoding: keep the character, substitute
a letter for it (``1d10t``), or delete it (``i d i o t``, ``idiiiot``). An arc's cost is the channel cost of that
edit plus the surprisal of the emitted letter. The minimum-cost path gives the deobfuscated text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.arrays import (
    changes,
    flatten,
    lengths_to_offsets,
    expand_spans,
    find_runs,
    shift_values,
    make_span_hasher,
)

# Model vocabulary: 0 for non-letters, 1-26 for a-z, and all other letters hashed into the remaining symbols.
NUM_SYMBOLS = 64
SLOTS_PER_SEGMENT = 128

# Leetspeak characters mapped to the letters they replace, and the most common separators in spaced-out words.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
}
COMMON_SEPARATORS = " .-_*"
# Substitute characters that are also used as separators between letters.
_BAR_CHARACTERS = "|+!"
_APOSTROPHES = "'’"

# Channel costs, in nats: the penalty for applying each edit, or for leaving an obvious obfuscation unchanged.
_SUBSTITUTION_COST = 1.0
_FINAL_SYMBOL_SUBSTITUTION_COST = 8.0
_KEEP_INNER_SUBSTITUTE_COST = 8.0
_KEEP_SEPARATOR_COST = 6.0
_DROP_UNCOMMON_SEPARATOR_COST = 1.0
_DROP_ISOLATED_SEPARATOR_COST = 7.0
_DROP_DOUBLED_CHAR_COST = 7.0
_DROP_ELONGATION_COST = 0.0

_AS_IS = 0
_AS_LETTER = slice(1, 3)
_AS_NOTHING = 3
_UNREACHABLE = (np.inf, 0)
# Consecutive deletions only occur in gaps and long runs of one character, so elsewhere four slots determine a state.
_SLOTS_PER_STATE = 4


@dataclass(frozen=True)
class CharacterModel:
    """Trigram model storing ``surprisal[state, symbol]`` in nats. A state is the current word's last two symbols."""

    surprisal: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from the output of ``count_trigrams``, smoothed with Witten-Bell interpolation."""
        trigrams = counts.reshape(NUM_SYMBOLS, NUM_SYMBOLS, NUM_SYMBOLS)
        probability = 1 / NUM_SYMBOLS
        for ngram_counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
            num_types = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            probability = (ngram_counts + num_types * probability) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_types
            )
        # Only words are modelled, so any number of non-letters between two words has zero cost.
        probability[0, 0, 0] = 1
        return cls(-np.log(probability).reshape(-1, NUM_SYMBOLS).astype(np.float32))

    def restore(
        self, letters: "Letters", slots_per_segment: int = SLOTS_PER_SEGMENT
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and offsets of the most likely deobfuscated texts.

        Long runs of ambiguous characters are split into segments of ``slots_per_segment`` and decoded as a batch.
        This only affects speed: the segments are joined exactly, so the path is optimal for any segment length.
        """
        lattice = Lattice.of(letters)
        trellis = _Trellis(self.surprisal, letters, lattice)
        codes = letters.codes.copy()
        arcs = trellis.best_arcs(trellis.joined(trellis.parts(slots_per_segment)))
        codes[lattice.slots] = lattice.codes[np.arange(len(arcs)), arcs]
        is_deletion = np.zeros(len(codes), bool)
        is_deletion[lattice.slots] = arcs == _AS_NOTHING
        drop_indices = np.flatnonzero(is_deletion & ~letters.gaps.holding(~is_deletion))
        return np.delete(codes, drop_indices), letters.offsets - np.searchsorted(
            drop_indices, letters.offsets
        )


class Alphabet:
    """Lookup tables indexed by code point. They are large but cheap to build, so each task builds its own lazily."""

    @cached_property
    def symbols(self) -> np.ndarray:
        codes = np.arange(0x110000, dtype=np.uint32)
        symbols = np.where(
            np.strings.isalpha(codes.view("U1")), 27 + codes % (NUM_SYMBOLS - 27), 0
        ).astype(np.uint8)
        symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
        return symbols

    @cached_property
    def stand_ins(self) -> np.ndarray:
        """The 1-based index of each character in ``CHAR_SUBSTITUTIONS``, or 0 if it is not listed."""
        indices = np.zeros(0x110000, np.uint8)
        indices[[ord(character) for character in CHAR_SUBSTITUTIONS]] = np.arange(
            1, len(CHAR_SUBSTITUTIONS) + 1
        )
        return indices

    def read(self, texts: pa.Array) -> "Letters":
        """Lowercase the texts and truncate each run of a repeated letter to two, the assumed maximum in a word."""
        lowered = pc.utf8_lower(texts)
        codes = np.frombuffer(
            flatten(lowered)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        untruncated = Letters(
            self, codes, lengths_to_offsets(pc.utf8_length(lowered).to_numpy())
        )
        is_excess = untruncated.repeats & shift_values(untruncated.repeats, 1)
        drop_indices = np.flatnonzero(is_excess)
        drop_indices = drop_indices[self.symbols[codes[drop_indices]] > 0]
        offsets = untruncated.offsets - np.searchsorted(
            drop_indices, untruncated.offsets
        )
        return Letters(
            self,
            np.delete(codes, drop_indices),
            offsets,
            np.delete(is_excess | shift_values(is_excess, -1), drop_indices),
        )


@dataclass(frozen=True)
class Letters:
    """A batch of texts as code points. ``stretched`` flags repeats in runs that were originally three or longer."""

    alphabet: Alphabet
    codes: np.ndarray
    offsets: np.ndarray
    stretched: np.ndarray | None = None

    @cached_property
    def symbols(self) -> np.ndarray:
        return self.alphabet.symbols.take(self.codes)

    @cached_property
    def stand_ins(self) -> np.ndarray:
        return self.alphabet.stand_ins.take(self.codes)

    @cached_property
    def follows(self) -> np.ndarray:
        """Whether each character has a predecessor in the same text."""
        has_previous = np.ones(len(self.codes) + 1, bool)
        has_previous[self.offsets] = False
        return has_previous[:-1]

    @cached_property
    def repeats(self) -> np.ndarray:
        return self.follows & ~changes(self.codes)

    @cached_property
    def gaps(self) -> "Gaps":
        return Gaps.of(self)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the value of each character's predecessor, or 0 at the start of a text."""
        return shift_values(values, 1) * self.follows

    def after(self, values: np.ndarray) -> np.ndarray:
        return shift_values(values * self.follows, -1)

    def states(self) -> np.ndarray:
        """Return the model state before each character, assuming no edits."""
        prev_symbols = self.before(self.symbols)
        return (self.before(prev_symbols) * (prev_symbols > 0)).astype(
            np.int32
        ) * NUM_SYMBOLS + prev_symbols

    def count_trigrams(self) -> np.ndarray:
        """Count each (state, symbol) pair, excluding trigrams that a substitute character may have corrupted."""
        is_noisy = self.stand_ins > 0
        is_noisy |= self.before(is_noisy | self.before(is_noisy))
        trigrams = self.states() * NUM_SYMBOLS + self.symbols
        final_trigrams = (
            trigrams[~shift_values(self.follows, -1) & ~is_noisy & (self.symbols > 0)]
            % NUM_SYMBOLS**2
            * NUM_SYMBOLS
        )
        counts = np.bincount(
            np.append(trigrams * ~is_noisy, final_trigrams), minlength=NUM_SYMBOLS**3
        )
        counts[0] = 0
        return counts


@dataclass(frozen=True)
class Gaps:
    """Separator runs, of any type and length, between isolated characters in an array of ``size`` code points.

    Consecutive gaps form a chain. ``evident`` flags a chain's most frequent gap as letter spacing, provided it repeats
    or the chain is long. ``odd`` flags the other gaps in that chain, which may be word boundaries: ``y o u / f o o l``.
    ``lone`` flags any other gap between two letters, except for the apostrophe in a contraction like ``i'm``.
    """

    size: int
    starts: np.ndarray
    ends: np.ndarray
    evident: np.ndarray
    odd: np.ndarray
    lone: np.ndarray

    @classmethod
    def of(cls, letters: Letters) -> "Gaps":
        is_letter = letters.symbols > 0
        in_word = is_letter | (letters.stand_ins > 0)
        is_isolated = in_word & ~letters.before(in_word) & ~letters.after(in_word)
        in_word[_find_separator_bars(letters, in_word, is_isolated)] = False
        starts, ends = find_runs(~in_word, letters.offsets)
        is_gap = (
            letters.before(is_isolated)[starts] & letters.after(is_isolated)[ends - 1]
        )
        starts, ends = starts[is_gap], ends[is_gap]

        continues_chain = shift_values(ends + 1, 1) == starts
        chain_ids = np.cumsum(~continues_chain) - 1
        chain_starts = np.flatnonzero(~continues_chain)
        gap_offsets = lengths_to_offsets(ends - starts)
        gap_hashes = make_span_hasher(letters.codes[expand_spans(starts, ends)])(
            gap_offsets[:-1], gap_offsets[1:]
        )
        group_ids = np.unique(
            chain_ids << 32 | np.unique(gap_hashes, return_inverse=True)[1],
            return_inverse=True,
        )[1]
        counts = np.bincount(group_ids)[group_ids]
        is_spacing = (
            counts == np.maximum.reduceat(counts, chain_starts)[chain_ids]
        ) & ((counts > 1) | (np.bincount(chain_ids)[chain_ids] > 2))
        # Treat a chain without letters as a list of numbers or arithmetic, unless it uses common separators.
        is_spacing &= np.logical_or.reduceat(
            is_letter[starts - 1] | is_letter[ends], chain_starts
        )[chain_ids]
        is_common = (ends - starts == 1) & _is_in_charset(
            letters.codes[starts], COMMON_SEPARATORS
        )
        ends_common_pair = is_common & shift_values(is_common, 1) & continues_chain
        is_spacing |= ends_common_pair | shift_values(ends_common_pair, -1)
        in_spaced_chain = np.logical_or.reduceat(is_spacing, chain_starts)[chain_ids]
        is_apostrophe = (ends - starts == 1) & _is_in_charset(
            letters.codes[starts], _APOSTROPHES
        )
        is_isolated_gap = (
            ~in_spaced_chain & ~is_apostrophe & is_letter[starts - 1] & is_letter[ends]
        )
        return cls(
            len(in_word),
            starts,
            ends,
            is_spacing,
            in_spaced_chain & ~is_spacing,
            is_isolated_gap,
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-gap values to a per-character array, with 0 outside gaps."""
        expanded = np.zeros(self.size, values.dtype)
        expanded[expand_spans(self.starts, self.ends)] = np.repeat(
            values, self.ends - self.starts
        )
        return expanded

    def holding(self, keep_mask: np.ndarray) -> np.ndarray:
        """Flag all characters of gaps that overlap ``keep_mask``. These gaps are word boundaries and stay intact."""
        gap_offsets = lengths_to_offsets(self.ends - self.starts)[:-1]
        return self.spread(
            np.logical_or.reduceat(
                keep_mask[expand_spans(self.starts, self.ends)], gap_offsets
            )
        )


@dataclass(frozen=True)
class Lattice:
    """The ambiguous positions (``slots``), with the code point and channel cost of each candidate arc."""

    slots: np.ndarray
    codes: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, letters: Letters) -> "Lattice":
        gaps = letters.gaps
        is_letter = letters.symbols > 0
        is_substitute = letters.stand_ins > 0
        is_substitute[expand_spans(gaps.starts, gaps.ends)] = False
        is_spacing = gaps.spread(gaps.evident)
        in_spaced_chain = gaps.spread(gaps.evident | gaps.odd)
        gap_drop_costs = (
            _DROP_UNCOMMON_SEPARATOR_COST * gaps.odd
            + _DROP_ISOLATED_SEPARATOR_COST * gaps.lone
        )
        separator_drop_costs = gaps.spread(gap_drop_costs / (gaps.ends - gaps.starts))

        is_isolated = is_letter & ~letters.before(is_letter) & ~letters.after(is_letter)
        is_bar = letters.before(is_isolated) & letters.after(is_isolated)
        is_bar[is_bar] = _is_in_charset(letters.codes[is_bar], _BAR_CHARACTERS)
        is_bar &= letters.before(letters.before(is_bar)) | letters.after(
            letters.after(is_bar)
        )
        is_separator = is_spacing | (separator_drop_costs > 0) | is_bar

        starts, ends = find_runs(is_substitute, letters.offsets)
        is_inner_run = letters.after(is_letter | is_spacing)[ends - 1]
        adjoins_word = (
            letters.after(is_letter | in_spaced_chain)[ends - 1]
            | letters.before(is_letter | in_spaced_chain)[starts]
        )
        is_candidate = np.zeros_like(is_substitute)
        is_inner = np.zeros_like(is_substitute)
        is_candidate[expand_spans(starts[adjoins_word], ends[adjoins_word])] = True
        is_inner[expand_spans(starts[is_inner_run], ends[is_inner_run])] = True
        is_repeat = letters.repeats & (is_letter | is_candidate)

        slots = np.flatnonzero(is_candidate | is_repeat | is_separator)
        substitution_table = np.array(
            [
                [ord(letter) for letter in targets.ljust(2, "\0")]
                for targets in ["", *CHAR_SUBSTITUTIONS.values()]
            ]
        )
        codes = np.zeros((len(slots), 4), np.int64)
        costs = np.full((len(slots), 4), np.inf)
        codes[:, _AS_IS], codes[:, _AS_LETTER] = (
            letters.codes[slots],
            substitution_table[(letters.stand_ins * is_substitute)[slots]],
        )
        # An exclamation mark at the end of a word is almost always punctuation.
        is_exclamation = (codes[:, _AS_IS] == ord("!")) & ~is_inner[slots]
        costs[:, _AS_IS] = (
            _KEEP_SEPARATOR_COST * is_spacing[slots]
            + _KEEP_INNER_SUBSTITUTE_COST * is_inner[slots]
        )
        substitution_costs = np.where(
            is_exclamation, _FINAL_SYMBOL_SUBSTITUTION_COST, _SUBSTITUTION_COST
        )[:, None]
        costs[:, _AS_LETTER] = np.where(
            codes[:, _AS_LETTER] > 0, substitution_costs, np.inf
        )
        repeat_drop_costs = np.where(
            letters.stretched[slots], _DROP_ELONGATION_COST, _DROP_DOUBLED_CHAR_COST
        )
        drop_conditions = [is_separator[slots], is_repeat[slots] & ~is_exclamation]
        costs[:, _AS_NOTHING] = np.select(
            drop_conditions, [separator_drop_costs[slots], repeat_drop_costs], np.inf
        )
        return cls(slots, codes, costs)


class _Segments(NamedTuple):
    """Slot ranges and their entry states. ``is_cut`` flags segments whose run continues in the next segment."""

    starts: np.ndarray
    ends: np.ndarray
    entries: np.ndarray
    is_cut: np.ndarray


class _ViterbiPaths(NamedTuple):
    """The minimum-cost path to each state of each segment after a Viterbi step.

    Each path extends its ``parent`` (an index into the previous step's unfinished paths) by an ``arc`` of a lattice ``row``.
    """

    part: np.ndarray
    state: np.ndarray
    cost: np.ndarray
    parent: np.ndarray
    row: np.ndarray
    arc: np.ndarray
    finished: np.ndarray


class _Trellis:
    """A lattice scored by a character model. Unambiguous characters share a sentinel row with one zero-cost arc."""

    def __init__(self, surprisal: np.ndarray, letters: Letters, lattice: Lattice):
        self._surprisal = surprisal
        self._letters = letters
        self._costs = np.vstack([lattice.costs, [0, np.inf, np.inf, np.inf]])
        self._readings = letters.alphabet.symbols[
            np.vstack([lattice.codes, [0, 0, 0, 0]])
        ]
        self._row_at = np.full(len(letters.codes), -1)
        self._row_at[lattice.slots] = np.arange(len(lattice.slots))

    def parts(self, most: int) -> _Segments:
        """Split the spans where paths diverge into segments of up to ``most`` slots.

        All paths converge after two unambiguous characters or an unambiguous gap, so the spans between these points
        can be decoded independently without changing the best path. ``joined`` resolves entry states after a split.
        """
        letters = self._letters
        is_ambiguous = self._row_at >= 0
        has_ambiguous_state = letters.before(
            is_ambiguous | (letters.before(is_ambiguous) & (letters.symbols > 0))
        )
        positions = np.flatnonzero(is_ambiguous | has_ambiguous_state)
        offset_in_span = positions - np.maximum.accumulate(
            np.where(has_ambiguous_state[positions], 0, positions)
        )
        start_indices = np.flatnonzero(offset_in_span % most == 0)
        starts = positions[start_indices]
        ends = starts + np.diff(start_indices, append=len(positions))
        return _Segments(
            starts,
            ends,
            letters.states()[starts],
            shift_values(offset_in_span[start_indices] > 0, -1),
        )

    def joined(self, segments: _Segments) -> _Segments:
        """Resolve the optimal entry state after each split with a second Viterbi pass over whole segments."""
        if not segments.is_cut.any():
            return segments
        entry_states = segments.entries.copy()
        best_paths = defaultdict(dict)
        for segment, entry_state, exit_state, cost in sorted(self._crossings(segments)):
            if segment and segments.is_cut[segment - 1]:
                cost += best_paths[segment - 1].get(entry_state, _UNREACHABLE)[0]
            best_paths[segment][exit_state] = min(
                (cost, entry_state), best_paths[segment].get(exit_state, _UNREACHABLE)
            )
        for segment, best_by_exit in reversed(best_paths.items()):
            _, entry_states[segment] = (
                best_by_exit[entry_states[segment + 1]]
                if segments.is_cut[segment]
                else min(best_by_exit.values())
            )
        return segments._replace(entries=entry_states)

    def best_arcs(self, segments: _Segments) -> np.ndarray:
        """Return the arc at each ambiguous slot on the minimum-cost path through the joined segments."""
        exit_states = shift_values(segments.entries, -1)
        backpointers = []
        for paths in self._search(segments):
            ends_best_path = paths.finished & (
                ~segments.is_cut[paths.part] | (paths.state == exit_states[paths.part])
            )
            backpointers.append(
                (paths.parent, paths.row, paths.arc, paths.finished, ends_best_path)
            )
        arcs = np.zeros(len(self._costs), np.int64)
        selected_parents = np.zeros(0, np.int64)
        for parent, row, arc, finished, ends_best_path in reversed(backpointers):
            selected = np.append(
                np.flatnonzero(~finished)[selected_parents],
                np.flatnonzero(ends_best_path),
            )
            arcs[row[selected]], selected_parents = arc[selected], parent[selected]
        return arcs[:-1]

    def _crossings(self, segments: _Segments) -> Iterator[tuple[int, int, int, float]]:
        """Yield every ``(segment, entry state, exit state, minimum cost)`` for segments adjacent to a split."""
        follows_split = shift_values(segments.is_cut, 1)
        repeats = self._letters.repeats
        gaps = self._letters.gaps
        # A third consecutive identical character adds no new state, and neither does a gap's second character.
        is_redundant = repeats & shift_values(repeats, 1)
        is_redundant[expand_spans(gaps.starts + 1, gaps.ends)] = True
        context_slots = np.flatnonzero(~is_redundant)
        candidates = [
            (segment, segments.entries[segment])
            for segment in np.flatnonzero(segments.is_cut & ~follows_split)
        ]
        for segment in np.flatnonzero(follows_split):
            prev_slots = context_slots[
                : np.searchsorted(context_slots, segments.starts[segment])
            ]
            candidates += [
                (segment, state)
                for state in self._states_after(prev_slots[-_SLOTS_PER_STATE:])
            ]
        segment, entry_state = np.array(candidates).T
        for paths in self._search(
            _Segments(
                segments.starts[segment],
                segments.ends[segment],
                entry_state,
                segments.is_cut[segment],
            )
        ):
            candidate, state, cost = (
                paths.part[paths.finished],
                paths.state[paths.finished],
                paths.cost[paths.finished],
            )
            yield from zip(
                segment[candidate].tolist(),
                entry_state[candidate].tolist(),
                state.tolist(),
                cost.tolist(),
                strict=True,
            )

    def _states_after(self, slots: np.ndarray) -> set[int]:
        """Return all states reachable after decoding ``slots``."""
        states = {0}
        for slot in slots:
            row, prev_states = self._row_at[slot], (
                states if self._letters.follows[slot] else {0}
            )
            symbols = {
                int(self._letters.symbols[slot]),
                *filter(None, self._readings[row, _AS_LETTER].tolist()),
            }
            states = {
                _next_state(state, symbol)
                for state in prev_states
                for symbol in symbols
            }
            if np.isfinite(self._costs[row, _AS_NOTHING]):
                states |= prev_states
        return states

    def _search(self, segments: _Segments) -> Iterator[_ViterbiPaths]:
        """Run batched Viterbi, one slot per step. Only segments ending at a split keep multiple final paths."""
        segment, state, cost = (
            np.arange(len(segments.starts)),
            segments.entries,
            np.zeros(len(segments.starts)),
        )
        ends_text = np.isin(segments.ends, self._letters.offsets)
        for step in count():
            if not segment.size:
                return
            parent, arc = np.nonzero(
                np.isfinite(self._costs[self._row_at[segments.starts[segment] + step]])
            )
            segment, prev_state = segment[parent], state[parent]
            slot = segments.starts[segment] + step
            row, is_deletion, finished = (
                self._row_at[slot],
                arc == _AS_NOTHING,
                slot + 1 == segments.ends[segment],
            )
            symbol = np.where(
                arc == _AS_IS, self._letters.symbols[slot], self._readings[row, arc]
            )
            state = np.where(is_deletion, prev_state, _next_state(prev_state, symbol))
            cost = (
                cost[parent]
                + self._costs[row, arc]
                + self._surprisal[prev_state, symbol] * ~is_deletion
            )
            cost += self._surprisal[state, 0] * (finished & ends_text[segment])
            best = _argmin_by_group(
                segment * NUM_SYMBOLS**2
                + state * (~finished | segments.is_cut[segment]),
                cost,
            )
            yield _ViterbiPaths(
                *(
                    values[best]
                    for values in (segment, state, cost, parent, row, arc, finished)
                )
            )
            active = best[~finished[best]]
            segment, state, cost = segment[active], state[active], cost[active]


def _is_in_charset(codes: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(codes, [ord(character) for character in characters])


def _find_separator_bars(
    letters: Letters, in_word: np.ndarray, is_isolated: np.ndarray
) -> np.ndarray:
    """Return the positions of single bars that alternate with single letters at least three times: ``f | o | o | l``."""
    positions = np.flatnonzero(is_isolated)
    codes = letters.codes[positions]
    is_letter = letters.symbols[positions] > 0
    ranks = np.searchsorted(np.flatnonzero(in_word), positions) + np.searchsorted(
        letters.offsets, positions, "right"
    )
    is_consecutive = np.diff(ranks, prepend=-1) == 1
    is_bar = (
        _is_in_charset(codes, _BAR_CHARACTERS)
        & is_consecutive
        & shift_values(is_letter, 1)
        & shift_values(is_consecutive & is_letter, -1)
    )
    is_repeat = is_bar & shift_values(is_bar, 2) & (codes == shift_values(codes, 2))
    is_middle = is_repeat & shift_values(is_repeat, -2)
    return positions[
        is_middle | shift_values(is_middle, 2) | shift_values(is_middle, -2)
    ]


def _next_state(state: np.ndarray | int, symbol: np.ndarray | int) -> np.ndarray | int:
    return (state % NUM_SYMBOLS * NUM_SYMBOLS + symbol) * (symbol > 0)


def _argmin_by_group(groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost in each group, breaking ties by first occurrence."""
    order = np.argsort(groups, kind="stable")
    is_group_start = changes(groups[order])
    costs = costs[order]
    group_ids = np.cumsum(is_group_start) - 1
    min_indices = np.flatnonzero(
        costs == np.minimum.reduceat(costs, np.flatnonzero(is_group_start))[group_ids]
    )
    return order[min_indices[changes(group_ids[min_indices])]]
