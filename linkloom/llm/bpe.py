"""Byte-level byte-pair encoding (BPE) and decoding, with merge rounds vectorised over a batch of texts."""

import json
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from linkloom.errors import RejectedInputError
from linkloom.llm.arrays import (
    to_binary_array,
    changes,
    flatten,
    lists,
    lengths_to_offsets,
    expand_spans,
    shift_values,
    to_struct_array,
)
from linkloom.llm.columns import map_chunks, sanitise_text, with_struct_fields

# Each distinct word is merged only once per chunk, so chunks larger than the default are more efficient.
_CHUNK_SIZE = 2**21
_NO_MERGE = np.iinfo(np.int32).max

# Letters and numbers assigned after Unicode 16, which tokenizer files do not treat as letters or numbers.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CHAR_CLASS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)

# A character's category is the index of the capture group that matches it: letter, number, whitespace, or none.
_CHAR_CATEGORY_PATTERN = regex.compile(
    rf"[{_NEWER_UNICODE_CHAR_CLASS}]|(\p{{L}})|(\p{{N}})|(\s)|"
)
_OTHER, _SPACE = 0, 3
_ASCII_CATEGORIES = np.array(
    [
        _CHAR_CATEGORY_PATTERN.match(chr(code)).lastindex or _OTHER
        for code in range(128)
    ],
    np.uint8,
)

# English contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level tokenizer stored as arrays. Its size depends on the tokenizer file, not on the corpus.

    Attributes:
        byte_ids: the token id of each of the 256 byte values.
        pair_keys: ``left * vocab_size + right`` for every merge, sorted, followed by a sentinel larger than any key.
        pair_ranks: the merge rank of each pair key. Lower ranks merge first.
        merged_ids: the token id produced by each merge, indexed by rank.
        tokens: the bytes of each token, indexed by id.
        added: the ids of added tokens such as ``<|endoftext|>``, which are always encoded as a single token.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    tokens: pa.Array
    added: dict[bytes, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a plain byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    _validate_tokenizer_config(config, path)
    ids = config["model"]["vocab"]
    # The file stores printable bytes as themselves and maps the rest to code points starting at U+0100.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    remapped_codes = count(0x100)
    char_to_byte = {
        chr(byte if byte in printable else next(remapped_codes)): byte
        for byte in range(256)
    }
    added = {token["content"].encode(): token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        id_: bytes(map(char_to_byte.get, token))
        for token, id_ in ids.items()
        if id_ not in added.values()
    }
    id_to_bytes |= {id_: token for token, id_ in added.items()}
    vocab_size = max(id_to_bytes) + 1
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    keys = np.array(
        [ids[left] * vocab_size + ids[right] for left, right in merges], np.int64
    )
    ranks = np.argsort(keys)
    return Vocabulary(
        byte_ids=np.array([ids[character] for character in char_to_byte], np.int32),
        pair_keys=np.append(keys[ranks], vocab_size * vocab_size),
        pair_ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
        merged_ids=np.array([ids[left + right] for left, right in merges], np.int32),
        tokens=pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(vocab_size)], pa.binary()
        ),
        added=added,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without truncation. Null or empty text yields an empty list.

    When pairs have the same rank, the leftmost merges first. Every row gets its own result, including duplicates.
    Output columns overwrite existing columns of the same name, other columns pass through, and empty input
    produces empty output.
    """
    return docs.withColumn(
        "ids", _apply(docs, vocabulary, _encode, sanitise_text(), "array<int>")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the tokens in ``ids`` into a ``decoded`` text column.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    valid_ids = F.filter("ids", lambda id_: id_.between(0, len(vocabulary.tokens) - 1))
    ids = coalesce(valid_ids, array()).cast("array<int>")
    return df.withColumn("decoded", _apply(df, vocabulary, _decode, ids, "string"))


def encode_packed(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, so training shards can be written with the text to verify a lossless round trip.

    Adds ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers) and ``decoded``. Edge cases and
    existing columns are handled as in ``encode``.
    """
    return_type = "n_tokens bigint, packed_ids binary, decoded string"
    return with_struct_fields(
        docs, _apply(docs, vocabulary, _encode_packed, sanitise_text(), return_type)
    )


def _apply(
    df: DataFrame, vocabulary: Vocabulary, func, values: Column, return_type: str
) -> Column:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return map_chunks(
        lambda chunk: func(chunk, Vocabulary(**broadcast_vocab.value)),
        values,
        return_type,
        _CHUNK_SIZE,
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = flatten(texts)
    added_starts, added_ends, added_ids = _find_added_tokens(
        data, offsets, vocabulary.added
    )
    is_word_start = _find_word_starts(
        data, np.concatenate([offsets, added_starts, added_ends])
    )
    is_word_start[expand_spans(added_starts + 1, added_ends)] = False
    word_offsets = np.flatnonzero(is_word_start)
    words = to_binary_array(data, word_offsets).dictionary_encode()
    word_encodings = _apply_merges(*flatten(words.dictionary), vocabulary)
    encoding_indices = words.indices.to_numpy().copy()
    encoding_indices[np.searchsorted(word_offsets, added_starts)] = len(
        word_encodings
    ) + np.arange(len(added_ids))
    added_encodings = lists(added_ids.astype(np.int32), np.arange(len(added_ids) + 1))
    ids, token_offsets = flatten(
        pa.concat_arrays([word_encodings, added_encodings]).take(encoding_indices)
    )
    return lists(ids, token_offsets[np.searchsorted(word_offsets, offsets)])


def _decode(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids, token_offsets = flatten(id_lists)
    data, offsets = flatten(vocabulary.tokens.take(ids))
    byte_strings = to_binary_array(data, offsets[token_offsets]).to_pylist()
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )


def _encode_packed(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    id_lists = _encode(texts, vocabulary)
    ids, token_offsets = flatten(id_lists)
    packed = to_binary_array(ids.astype("<u4").view(np.uint8), 4 * token_offsets)
    return to_struct_array(
        n_tokens=np.diff(token_offsets),
        packed_ids=packed,
        decoded=_decode(id_lists, vocabulary),
    )


def _find_added_tokens(
    data: np.ndarray, offsets: np.ndarray, added_tokens: dict[bytes, int]
) -> np.ndarray:
    """Find added tokens by leftmost-longest matching, and return their starts, ends and ids as three rows."""
    buffer, matches = data.tobytes(), []
    if present_tokens := sorted(
        (token for token in added_tokens if token in buffer), key=len, reverse=True
    ):
        pattern = regex.compile(b"|".join(map(regex.escape, present_tokens)))
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            matches += [
                (*match.span(), added_tokens[match[0]])
                for match in pattern.finditer(buffer, start, end)
            ]
    return np.array(matches, np.int64).reshape(-1, 3).T


def _find_word_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Pre-tokenize ``data`` into a mask of word starts, with one extra entry after the last byte.

    A word is a run of letters, of numbers or of other non-whitespace characters, with an optional leading space;
    a contraction; or a run of whitespace, whose last character is split off if more text follows. Words never
    cross ``boundaries``.
    """
    categories = _classify_characters(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_word_start = np.append(changes(categories), True) | is_boundary
    after_space = np.flatnonzero(
        (categories != _SPACE)
        & shift_values(categories == _SPACE, 1)
        & ~is_boundary[:-1]
    )
    is_word_start[after_space[data[after_space - 1] == ord(" ")]] = False
    last_space = after_space - 1
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_word_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[data[matches + distance] == byte]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Return the category of the character that each UTF-8 byte belongs to."""
    categories = _ASCII_CATEGORIES.take(data, mode="clip")
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    category_lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    for code in np.flatnonzero(np.bincount(code_points)).tolist():
        category_lookup[code] = (
            _CHAR_CATEGORY_PATTERN.match(chr(code)).lastindex or _OTHER
        )
    categories[non_ascii] = category_lookup[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return categories


def _apply_merges(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.Array:
    """Return the token ids of each word. Each round merges all occurrences of every word's lowest-ranked pair.

    Words with no mergeable pair are excluded from later rounds, and only pairs adjacent to a merge are looked up again.
    """

    def lookup_ranks(left_idx: np.ndarray) -> np.ndarray:
        keys = symbols[left_idx].astype(np.int64) * len(
            vocabulary.tokens
        ) + symbols.take(left_idx + 1, mode="clip")
        encoded_keys = pa.array(keys).dictionary_encode()
        keys = encoded_keys.dictionary.to_numpy()
        slots = np.searchsorted(vocabulary.pair_keys, keys)
        key_ranks = np.where(
            vocabulary.pair_keys[slots] == keys, vocabulary.pair_ranks[slots], _NO_MERGE
        )
        return np.where(
            is_word_end[left_idx], _NO_MERGE, key_ranks[encoded_keys.indices.to_numpy()]
        )

    symbols, positions, is_word_end = (
        vocabulary.byte_ids[data],
        np.arange(len(data)),
        np.zeros(len(data), bool),
    )
    is_word_end[offsets[1:] - 1] = True
    ranks = lookup_ranks(positions)
    token_ids = symbols.copy()
    while symbols.size:
        word_offsets = np.append(0, np.flatnonzero(is_word_end) + 1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
        )
        is_active = min_ranks != _NO_MERGE
        left_idx = _drop_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks) & is_active)
        )
        symbols[left_idx], is_word_end[left_idx] = (
            vocabulary.merged_ids[ranks[left_idx]],
            is_word_end[left_idx + 1],
        )
        token_ids[positions[left_idx]], token_ids[positions[left_idx + 1]] = (
            symbols[left_idx],
            -1,
        )
        is_active[left_idx + 1] = False
        ranks[left_idx] = ranks[left_idx - 1] = -1
        active = np.flatnonzero(is_active)
        symbols, positions, is_word_end, ranks = (
            symbols[active],
            positions[active],
            is_word_end[active],
            ranks[active],
        )
        stale = np.flatnonzero(ranks < 0)
        ranks[stale] = lookup_ranks(stale)
    return lists(token_ids[token_ids >= 0], lengths_to_offsets(token_ids >= 0)[offsets])


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, such as ``aaaa``, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(changes(left_idx - np.arange(len(left_idx))), left_idx, 0)
    )
    return left_idx[(left_idx - run_starts) % 2 == 0]


def _validate_tokenizer_config(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        raise RejectedInputError(f"{path} is not a plain byte-level BPE tokenizer")
