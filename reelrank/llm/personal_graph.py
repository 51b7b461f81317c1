"""Build the token feature graph for the conditional random field (CRF) that tags names, secrets and numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.crf import FeatureGraph
from reelrank.llm.text import TextBlock, Tokens

# Cue words that typically precede personal data, plus common given names.
LEXICON = {
    "title": "mr mrs ms miss dr prof sir herr frau mme madame monsieur señor señora".split(),
    "address": "name named dear hello contact regards sincerely signed patient customer nom nombre".split(),
    "secret": "password passwd pwd passphrase secret token key apikey bearer passwort contraseña".split(),
    "number": "phone tel mobile fax call ssn passport account iban card konto telefon teléfono".split(),
    "link": "is was number no me at ist est".split(),
    "public": "commit sha checksum version isbn order page year".split(),
    "given": """ahmed aisha alejandro alexander alice amanda amir ana andrew angela anna anthony barbara benjamin brian
        camille carlos carmen catherine charles chen christopher claire daniel david deborah diego dmitri edward elena
        elizabeth emily emma fatima françois gabriel george giovanni giulia hannah hans helga hiroshi ibrahim isabel
        ivan jacques james jane javier jean jennifer jessica john jorge joseph josé joshua juan julia jürgen karen kevin
        klaus kwame laura lena linda lisa lucas luis marco margaret maria marie mary matthew michael michelle miguel
        mohammed monika nancy natalia nicolas olga olivia omar pablo patricia paul pedro peter pierre priya rachel rahul
        rebecca richard robert sabine samuel sandra sarah sofia sophie stefan steven susan thomas ursula wei william
        wolfgang yuki""".split(),
}
WORD_CLASS_IDS = {name: class_id for class_id, name in enumerate(LEXICON, start=1)}

# The first matching pattern determines a token's shape; the last pattern is a catch-all.
SHAPE_PATTERNS = {
    "lower": r"^[\p{Ll}\p{Lo}\p{Lm}]+$",
    "capitalised": r"^\p{Lu}\p{Ll}+$",
    "initial": r"^\p{Lu}$",
    "access_key": r"^(AKIA|ASIA)[A-Z0-9]{16}$",
    "upper": r"^\p{Lu}+$",
    "letters": r"^\p{L}+$",
    "two_digits": r"^[0-9]{1,2}$",
    "three_digits": r"^[0-9]{3}$",
    "four_digits": r"^[0-9]{4}$",
    "eight_digits": r"^[0-9]{5,8}$",
    "many_digits": r"^[0-9]+$",
    "short_code": r"^.{1,6}$",
    "code": r"^.{7,15}$",
    "long_code": r"",
}
SHAPE_IDS = {name: shape_id for shape_id, name in enumerate(SHAPE_PATTERNS)}

# Types of gap (separator) between adjacent tokens.
SPACE, STOP, ASSIGNMENT, JOINT, BRACKET, OTHER, LINE = range(7)
N_ATTRIBUTE_VALUES = 16
N_TEMPLATES = 11
N_FEATURES = N_TEMPLATES * N_ATTRIBUTE_VALUES**2
MIN_SKIP_EDGE_BYTES = 3
# Captures the stem of an alphabetic word so that variants of a name match: Kowalski, Kowalsky, the Kowalskis.
STEM_PATTERN = r"^(\p{L}{5,}?)[aeiy]?s?$"


def build_token_graph(
    block: TextBlock, tokens: Tokens, is_excluded: np.ndarray
) -> tuple[np.ndarray, FeatureGraph, np.ndarray]:
    """Return the candidate token indices, their feature graph and their stem group ids, skipping ``is_excluded`` tokens.

    A stem group contains the tokens of one text that differ only in case, accents or suffix. An ordinary word is
    assumed not to be personal data unless it follows a cue word or its stem group contains a candidate.
    Non-candidates still contribute to their neighbours' features. Chain edges connect adjacent tokens, and skip
    edges connect each token to the next one in its stem group.
    """
    lowercase_vocab = pc.utf8_lower(tokens.vocabulary).dictionary_encode()
    shape = _classify_shapes(tokens.vocabulary)[tokens.codes]
    word_class = _classify_words(lowercase_vocab)[tokens.codes]
    gap = _classify_gaps(block, tokens)
    prev_class = np.where(gap == LINE, 0, np.roll(word_class, 1))
    cue = prev_class
    for _ in range(2):
        cue = np.where(prev_class == WORD_CLASS_IDS["link"], np.roll(cue, 1), cue)

    is_ordinary = (shape == SHAPE_IDS["lower"]) | (
        (shape <= SHAPE_IDS["initial"]) & ((gap == STOP) | (gap == LINE))
    )
    has_cue = (
        (cue == WORD_CLASS_IDS["secret"])
        | (cue == WORD_CLASS_IDS["title"])
        | (word_class == WORD_CLASS_IDS["given"])
    )
    is_candidate = (~is_ordinary | has_cue) & ~is_excluded
    is_candidate |= (gap == JOINT) & np.roll(is_candidate, 1) | np.roll(
        is_candidate & (gap == JOINT), -1
    )
    stem_keys = tokens.owners() << 32 | _encode_stems(lowercase_vocab)[tokens.codes]
    can_skip = tokens.ends - tokens.starts >= MIN_SKIP_EDGE_BYTES
    nodes = np.flatnonzero(
        (
            is_candidate
            | _mask_matching_tokens(stem_keys, is_candidate & can_skip & ~is_excluded)
        )
        & ~is_excluded
    )

    next_indices = (nodes + 1) % max(len(gap), 1)
    node_shape = shape[nodes]
    gap_before = gap[nodes]
    gap_after = gap[next_indices]
    left_shape = np.where(gap_before == LINE, len(SHAPE_PATTERNS), shape[nodes - 1])
    right_shape = np.where(gap_after == LINE, len(SHAPE_PATTERNS), shape[next_indices])
    attribute_pairs = (
        (np.zeros_like(node_shape), 0),
        (node_shape, 0),
        (node_shape, word_class[nodes]),
        (node_shape, cue[nodes]),
        (node_shape, gap_before),
        (node_shape, gap_after),
        (node_shape, left_shape),
        (node_shape, right_shape),
        (cue[nodes], gap_before),
        (left_shape, gap_before),
        (right_shape, gap_after),
    )
    features = [
        (template * N_ATTRIBUTE_VALUES + first.astype(np.int64)) * N_ATTRIBUTE_VALUES
        + second
        for template, (first, second) in enumerate(attribute_pairs)
    ]

    chain_sources = np.flatnonzero(
        (np.diff(nodes) == 1) & np.isin(gap_before[1:], (SPACE, JOINT, BRACKET))
    )
    order = np.argsort(stem_keys[nodes], kind="stable")
    has_skip_edge = (
        (np.diff(stem_keys[nodes][order]) == 0)
        & (np.diff(nodes[order]) > 1)
        & can_skip[nodes[order[1:]]]
    )
    edges = (chain_sources, chain_sources + 1), (
        order[:-1][has_skip_edge],
        order[1:][has_skip_edge],
    )
    return (
        nodes,
        FeatureGraph(np.stack(features), edges),
        np.where(can_skip[nodes], stem_keys[nodes], -1 - nodes),
    )


def _encode_stems(lowercase_vocab: pa.DictionaryArray) -> np.ndarray:
    """Return a stem id for each word. Words that differ only in accents or suffix share an id."""
    unaccented = pc.replace_substring_regex(
        pc.utf8_normalize(lowercase_vocab.dictionary, "NFD"), r"[\x{300}-\x{36F}]", ""
    )
    stems = pc.replace_substring_regex(
        unaccented, STEM_PATTERN, r"\1"
    ).dictionary_encode()
    return stems.indices.to_numpy()[lowercase_vocab.indices.to_numpy()]


def _mask_matching_tokens(stem_keys: np.ndarray, is_selected: np.ndarray) -> np.ndarray:
    """Return a mask of tokens that share a stem key with a selected token. A prefilter on stem id rules out most."""
    stem_ids = stem_keys & 0xFFFFFFFF
    candidates = np.flatnonzero(np.isin(stem_ids, stem_ids[is_selected], kind="table"))
    mask = np.zeros(len(stem_keys), bool)
    mask[candidates] = np.isin(stem_keys[candidates], stem_keys[is_selected])
    return mask


def _classify_shapes(vocabulary: pa.Array) -> np.ndarray:
    shapes = np.zeros(len(vocabulary), np.uint8)
    remaining = np.arange(len(vocabulary))
    for shape_id, pattern in enumerate(SHAPE_PATTERNS.values()):
        matches = pc.match_substring_regex(
            vocabulary.take(remaining), pattern
        ).to_numpy(zero_copy_only=False)
        shapes[remaining[matches]], remaining = shape_id, remaining[~matches]
    return shapes


def _classify_words(lowercase_vocab: pa.DictionaryArray) -> np.ndarray:
    class_by_word = {
        word: WORD_CLASS_IDS[name] for name, words in LEXICON.items() for word in words
    }
    lexicon_indices = (
        pc.index_in(
            lowercase_vocab.dictionary,
            pa.array(class_by_word, lowercase_vocab.dictionary.type),
        )
        .fill_null(-1)
        .to_numpy()
    )
    return np.array([*class_by_word.values(), 0], np.uint8)[lexicon_indices][
        lowercase_vocab.indices.to_numpy()
    ]


def _classify_gaps(block: TextBlock, tokens: Tokens) -> np.ndarray:
    """Classify the gap before each token using the gap's first two bytes and its last byte."""
    gap_starts = np.concatenate([[0], tokens.ends])[:-1]
    gap_sizes = tokens.starts - gap_starts
    first_byte = block.bytes[gap_starts]
    last_byte = block.bytes[tokens.starts - 1]
    second_byte = np.where(gap_sizes > 1, block.bytes[gap_starts + 1], first_byte)

    def prefix_contains(characters: str) -> np.ndarray:
        return np.logical_or.reduce(
            [
                (first_byte == ord(char)) | (second_byte == ord(char))
                for char in characters
            ]
        )

    conditions = {
        LINE: prefix_contains("\n") | (last_byte == ord("\n")),
        SPACE: (gap_sizes == 1) & prefix_contains(" \t"),
        ASSIGNMENT: prefix_contains("=:"),
        JOINT: (gap_sizes == 1) & ~prefix_contains(",'"),
        STOP: prefix_contains(".?!"),
        BRACKET: (first_byte == ord(")")) & (gap_sizes == 2),
    }
    gaps = np.select(
        list(conditions.values()), list(map(np.uint8, conditions)), np.uint8(OTHER)
    )
    gaps[tokens.bounds[:-1][tokens.counts() > 0]] = LINE
    return gaps
