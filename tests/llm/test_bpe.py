import os
import random
import string
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkloom.errors import RejectedInputError
from linkloom.llm import bpe, tables
from tests.builders import rows
from tests.llm.builders import (
    collect_column,
    documents,
    make_documents_with_ids,
    prose,
    collect_sorted_null_safe,
    with_conflicting_columns,
)

FRAGMENTS = [*"aa stdm''  \n\t.!1é中😀²\u00a0\u2003\u0085\x1c\0"]
FRAGMENTS += ["re", "ve", "ll", "<|endoftext|>", "<|", "S", "the"]


@pytest.fixture(scope="module")
def vocabulary():
    return tables.load_corpus_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tables.TOKENIZER_FILE)
    )


def assert_encoding_matches_reference(spark, vocabulary, reference_tokenizer, texts):
    result = (
        bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    expected = (
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    )
    comparisons = zip(texts, result["ids"].to_pylist(), expected, strict=True)
    assert [
        text[:40]
        for text, actual_ids, expected_ids in comparisons
        if actual_ids != expected_ids
    ] == []
    assert result["decoded"].to_pylist() == texts


def test_contractions_spaces_and_special_tokens(spark, vocabulary, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_encoding_matches_reference(
        spark, vocabulary, library, [*texts, "<|endof", "text|>", "it'", "s"]
    )


def test_very_long_texts_and_words(spark, vocabulary, library):
    rng = random.Random(1)
    texts = [prose(rng, 16_000), "a" * 100_001, " " * 5000 + "=" * 7777]
    texts.append("".join(rng.choices(string.ascii_letters, k=9000)))
    assert_encoding_matches_reference(spark, vocabulary, library, texts)


def test_character_classes_match_reference_across_unicode_planes(
    spark, vocabulary, library
):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 23),
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[start : start + 8])
        for start in range(0, len(code_points), 8)
    ]
    assert_encoding_matches_reference(spark, vocabulary, library, texts)


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(2)
    id_lists = [
        [rng.choice([rng.randrange(300), 50256, 60000]) for _ in range(9)]
        for _ in range(500)
    ]
    table = pa.table({"doc_id": range(502), "ids": [*id_lists, None, [None, -1, 64]]})
    expected = library.decode_batch(id_lists, skip_special_tokens=False)
    assert collect_column(
        bpe.decode(spark.createDataFrame(table), vocabulary), "decoded"
    ) == [*expected, "", "a"]


def test_encode_packed_handles_edge_cases(spark, vocabulary):
    docs = make_documents_with_ids(
        spark, [(None, None), (1, ""), (2, "Hello world"), (2, "Hello world")]
    )
    packed = bpe.encode_packed(with_conflicting_columns(docs, "N_TOKENS"), vocabulary)
    hello_row = (2, 2, struct.pack("<2I", 15496, 995), "Hello world", "key")
    assert collect_sorted_null_safe(
        packed.select("doc_id", "n_tokens", "packed_ids", "decoded", "key")
    ) == collect_sorted_null_safe(
        [(None, 0, b"", "", "key"), (1, 0, b"", "", "key"), hello_row, hello_row]
    )
    assert rows(bpe.encode_packed(documents(spark, []), vocabulary)) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(RejectedInputError, match="byte-level"):
        bpe.read_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
