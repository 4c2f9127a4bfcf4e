"""Compile a BPE tokenizer with an end-of-word suffix into a deterministic transducer that counts tokens.

The transducer reads one code point at a time, and each transition outputs the number of tokens it finalizes.
The construction relies on a property of BPE (Berglund, Martens and van der Merwe, 2024): a token sequence is a
word's encoding if and only if no merge applies across the boundary of any two adjacent tokens. A state therefore
only needs to track the remaining candidate tokens for each position where the current token may have started.

The full transducer is far too large to materialize. As in a lazy DFA regex engine, each transition is compiled
on first use and cached in a lookup table.
"""

import json
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from math import inf

import numpy as np
from tokenizers import Tokenizer, normalizers

from riskloom.errors import InputError
from riskloom.llm.vocabularies import byte_alphabet

# The normalization and pre-tokenization rules implemented by the transducer's modes.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Both sentinels are unambiguous: no text contains a lone surrogate, and no token contains a literal space.
SPECIAL, WORD_END = "\ud800", " "
LETTER = "letter"
DIGIT = "digit"
SYMBOL = "symbol"
BLANK = "blank"
# A state is (mode, hypotheses), where the mode is a character class or a contraction prefix. A hypothesis is
# (index of the first candidate token, bytes matched, bitmask of candidates from that index, pending token count).
START_STATE = (BLANK, ())
CODE_BITS, COUNT_BITS = 21, 16
MOST_STATES, MOST_TRANSITIONS = 200_000, 1_000_000
MIN_LANES = 24


def validate_tokenizer(definition: str) -> list[str]:
    """Return the tokenizer's special tokens, or raise ``InputError`` if the transducer cannot match its counts."""
    spec = json.loads(definition)
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    if not (
        (spec["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and model.get("end_of_word_suffix")
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip", "normalized")
        )
    ):
        raise InputError(
            "only lower-casing, byte-level BPE tokenizers with word ends can be compiled"
        )
    vocab = {
        byte + suffix
        for byte in byte_alphabet()
        for suffix in ("", model["end_of_word_suffix"])
    }
    for left, right in model["merges"]:
        if left not in vocab or right not in vocab or left + right in vocab:
            raise InputError("each merge must make a new token of two earlier ones")
        vocab.add(left + right)
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


def to_symbols(text: str, special_tokens: list[str]) -> str:
    """Convert text to transducer input: replace each special token with a sentinel and NFC-normalize the rest."""
    for token in special_tokens:
        text = text.replace(token, SPECIAL)
    if unicodedata.is_normalized("NFC", text):
        return text
    return SPECIAL.join(map(normalizers.NFC().normalize_str, text.split(SPECIAL)))


class MergeTable:
    """The sorted vocabulary and the merge constraints that determine which tokens may be adjacent."""

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"]
        pairs = [
            (a, b.removesuffix(suffix) + WORD_END * b.endswith(suffix))
            for a, b in model["merges"]
        ]
        self._made_of = {
            left + right: (left, right, rank)
            for rank, (left, right) in enumerate(pairs)
        }
        self.tokens = sorted(
            [
                *self._made_of,
                *(byte + end for byte in byte_alphabet() for end in ("", WORD_END)),
            ]
        )

        tokens_by_prefix = defaultdict(list)
        for index, token in enumerate(self.tokens):
            for subtoken, merge_rank in self._edge(token, 0):
                tokens_by_prefix[subtoken].append((merge_rank, index))
        # A merge excludes the tokens whose leftmost subtoken at that rank is still the merge's right operand.
        self._vetoes = defaultdict(list)
        excluded_masks = defaultdict(int)
        for pending in tokens_by_prefix.values():
            pending.sort()
        for left, right, rank in reversed(self._made_of.values()):
            first_idx = bisect_left(self.tokens, right)
            pending = tokens_by_prefix[right]
            while pending and pending[-1][0] >= rank:
                excluded_masks[right] |= 1 << (pending.pop()[1] - first_idx)
            self._vetoes[left, right[0]].append(
                (rank, first_idx, excluded_masks[right])
            )

    def _edge(self, token: str, side: int) -> Iterator[tuple[str, float]]:
        """Yield each subtoken on a token's left (0) or right (1) edge with the rank of the merge that consumes it."""
        yield token, inf
        while merge := self._made_of.get(token):
            token = merge[side]
            yield token, merge[2]

    def span(self, prefix: str, first_idx: int = 0) -> tuple[int, int]:
        """Return the index range of tokens that start with ``prefix``, searching from ``first_idx``."""
        start = bisect_left(self.tokens, prefix, first_idx)
        return start, bisect_left(self.tokens, prefix + "\uffff", start)

    def followers(self, token: str, byte: str) -> tuple[int, int]:
        """Return the first index of tokens starting with ``byte`` and a bitmask of those that may follow ``token``."""
        start, stop = self.span(byte)
        allowed_mask = (1 << (stop - start)) - 1
        for subtoken, merge_rank in self._edge(token, 1):
            for rank, first_idx, excluded_mask in self._vetoes.get(
                (subtoken, byte), ()
            ):
                if rank < merge_rank:
                    allowed_mask &= ~(excluded_mask << (first_idx - start))
        return start, allowed_mask


class TransitionTable:
    """A vectorized open-addressing hash table from non-negative integers to integers."""

    def __init__(self, slots: int = 2**16):
        self.keys = np.full(slots, -1)
        self.values = np.full(slots, -1)
        self.size = 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mask = len(self.keys) - 1
        slots = (keys * 0x2545F4914F6CDD1D >> 36) & mask
        unresolved = np.flatnonzero(self.keys[slots] != keys)
        while len(unresolved):
            stored_keys = self.keys[slots[unresolved]]
            unresolved = unresolved[
                (stored_keys >= 0) & (stored_keys != keys[unresolved])
            ]
            slots[unresolved] = (slots[unresolved] + 1) & mask
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        return self.values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already present."""
        self.size += len(keys)
        if 2 * self.size > len(self.keys):
            keys = np.append(keys, self.keys[self.keys >= 0])
            values = np.append(values, self.values[self.keys >= 0])
            self.keys, self.values = np.full((2, 2 << self.size.bit_length()), -1)
        while len(keys):
            slots = self._slots(keys)
            self.keys[slots] = keys
            inserted = self.keys[slots] == keys
            self.values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]


class Transducer:
    """A lazily compiled token-counting transducer. State ids start at 0, which is ``START_STATE``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self._merges = MergeTable(spec["model"])
        self._alphabet = byte_alphabet()
        minimal_spec = {
            "pre_tokenizer": spec["pre_tokenizer"],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(minimal_spec)).pre_tokenizer
        self._forget()

    def _forget(self) -> None:
        self.states, self._numbers, self._table = (
            [START_STATE],
            {START_STATE: 0},
            TransitionTable(),
        )
        self._characters, self._followers, self._guesses = (
            {SPECIAL: ((SPECIAL, SPECIAL),)},
            {},
            {},
        )

    def bound_memory(self) -> None:
        """Clear the caches if they exceed their size limits. Clearing invalidates existing state ids."""
        if len(self.states) > MOST_STATES or self._table.size > MOST_TRANSITIONS:
            self._forget()

    def number_of(self, state: tuple) -> int:
        """Return a state's worker-local id, assigning one if the state is new."""
        state_id = self._numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id

    def run(
        self,
        states: np.ndarray,
        codes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Process spans of code points in lockstep, each from its own state. Return final states and token counts."""
        order = np.argsort(starts - stops)
        starts = starts[order]
        stops = stops[order]
        states = states[order]
        emitted = np.zeros(len(order), np.int64)
        neg_lengths, step = starts - stops, 0
        while (num_lanes := np.searchsorted(neg_lengths, -step)) >= MIN_LANES:
            transitions = self._transitions(
                states[:num_lanes] << CODE_BITS | codes[starts[:num_lanes] + step]
            )
            states[:num_lanes] = transitions >> COUNT_BITS
            emitted[:num_lanes] += transitions & (2**COUNT_BITS - 1)
            step += 1
        cache = {}
        for lane in range(num_lanes):
            state, count = int(states[lane]), 0
            for code in codes[starts[lane] + step : stops[lane]].tolist():
                if (key := state << CODE_BITS | code) not in cache:
                    cache[key] = divmod(self._compile(key), 2**COUNT_BITS)
                state, increment = cache[key]
                count += increment
            states[lane], emitted[lane] = state, emitted[lane] + count
        return np.stack([states, emitted])[:, np.argsort(order)]

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        transitions = self._table.get(keys)
        if len(misses := np.flatnonzero(transitions < 0)):
            new_keys, inverse = np.unique_inverse(keys[misses])
            compiled = np.array(list(map(self._compile, new_keys.tolist())))
            self._table.add(new_keys, compiled)
            transitions[misses] = compiled[inverse]
        return transitions

    def _compile(self, key: int) -> int:
        """Compile a packed (state id, code point) key into a packed (next state id, token count) value."""
        state_id, code = divmod(key, 2**CODE_BITS)
        state, emitted = self._read(self.states[state_id], chr(code))
        return self.number_of(state) << COUNT_BITS | emitted

    def _read(self, state: tuple, text: str) -> tuple[tuple, int]:
        emitted = 0
        for character in text:
            if character not in self._characters:
                lowercase = normalizers.Lowercase().normalize_str(character)
                self._characters[character] = tuple(
                    zip(lowercase, map(self._kind_of, lowercase))
                )
            for lower_char, kind in self._characters[character]:
                state, increment = self._step(*state, lower_char, kind)
                emitted += increment
        return state, emitted

    def _kind_of(self, character: str) -> str:
        """Classify a character with the tokenizer's own pre-tokenizer, so that the Unicode version matches."""
        num_words = len(self._splitter.pre_tokenize_str(character * 2))
        if num_words != 1:
            return DIGIT if num_words else BLANK
        return (
            LETTER
            if len(self._splitter.pre_tokenize_str("a" + character)) == 1
            else SYMBOL
        )

    def _step(
        self, mode: str, hypotheses: tuple, character: str, kind: str
    ) -> tuple[tuple, int]:
        """Pre-tokenize one character: extend the current word, or end it and start the next."""
        if mode.startswith("'"):
            prefix = mode + character
            if prefix in CONTRACTIONS:
                return START_STATE, self._whole_word(prefix)
            if any(contraction.startswith(prefix) for contraction in CONTRACTIONS):
                return (prefix, ()), 0
            return self._read((SYMBOL, self._spell((), "'")[0]), prefix[1:])
        flushed = 0
        if kind != mode:
            hypotheses, flushed = (), self._end_word(hypotheses)
            if character == "'":
                return (character, ()), flushed
        if kind in (LETTER, SYMBOL):
            hypotheses, emitted = self._spell(hypotheses, character)
            return (kind, hypotheses), flushed + emitted
        return START_STATE, flushed + (
            self._whole_word(character) if kind == DIGIT else int(kind == SPECIAL)
        )

    def _whole_word(self, word: str) -> int:
        hypotheses, emitted = self._spell((), word)
        return emitted + self._end_word(hypotheses)

    def _end_word(self, hypotheses: tuple) -> int:
        """Return the number of tokens left to emit at the end of a word. Exactly one hypothesis can end there."""
        return sum(pending + 1 for *_, pending in self._grown(hypotheses, WORD_END))

    def _spell(self, hypotheses: tuple, text: str) -> tuple[tuple, int]:
        """Advance the hypotheses within a word, then deduct and emit the pending token count common to all."""
        for byte in text.encode():
            hypotheses = self._grown(hypotheses, self._alphabet[byte])
        emitted = min(hyp[3] for hyp in hypotheses)
        hypotheses = [
            (first_idx, depth, mask, pending - emitted)
            for first_idx, depth, mask, pending in hypotheses
        ]
        return tuple(map(self._guesses.setdefault, hypotheses, hypotheses)), emitted

    def _grown(self, hypotheses: tuple, byte: str) -> list[tuple]:
        """Extend each hypothesis by one byte. The one with a complete token may also start a new token."""
        merges = self._merges
        extended = []
        complete_token = ""
        next_pending = 0
        for first_idx, depth, mask, pending in hypotheses:
            token = merges.tokens[first_idx]
            start, stop = merges.span(token[:depth] + byte, first_idx)
            extended.append(
                (
                    start,
                    depth + 1,
                    mask >> (start - first_idx) & ((1 << (stop - start)) - 1),
                    pending,
                )
            )
            if len(token) == depth:
                complete_token, next_pending = token, pending + 1
        if (complete_token, byte) not in self._followers:
            self._followers[complete_token, byte] = merges.followers(
                complete_token, byte
            )
        start, mask = self._followers[complete_token, byte]
        extended.append((start, 1, mask, next_pending))
        shifts = (
            (hyp, (hyp[2] & -hyp[2]).bit_length() - 1) for hyp in extended if hyp[2]
        )
        return [
            (start + shift, depth, mask >> shift, pending)
            for (start, depth, mask, pending), shift in shifts
        ]
