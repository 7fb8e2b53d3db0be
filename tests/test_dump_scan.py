import bz2
import gzip
import random
import re
from collections import Counter

import pytest

from linkloom.sources.dump import restore_dump, scan_records, with_original_file_names
from linkloom.sources.tables import SCHEMAS
from tests.builders import write_files, make_dataframe, rows


def extract_expected_records(
    text: str, start_tag: str = "<page>", end_tag: str = "</page>"
) -> list[str]:
    return re.findall(f"{re.escape(start_tag)}.*?{re.escape(end_tag)}", text, re.DOTALL)


def count_scanned_records(spark, path, **tags) -> Counter:
    return Counter(xml for _, xml in rows(scan_records(spark, str(path), **tags)))


def generate_malformed_xml(seed: int, num_tokens: int) -> str:
    """Generate deliberately malformed XML from random synthetic tokens."""
    tokens = [
        "<page>",
        "</page>",
        '<page id="9">',
        "</pages>",
        "<",
        "</",
        "</page",
        "text ",
        "é𝐀",
        "\n",
        "\r\n",
    ]
    return "".join(random.Random(seed).choices(tokens, k=num_tokens))


@pytest.mark.parametrize("split_bytes", [257, 8191, 2**27])
def test_records_are_read_exactly_once_for_any_split_size(
    scattered, tmp_path, split_bytes
):
    files = {f"soup{seed}": generate_malformed_xml(seed, 300) for seed in range(6)}
    files["long"] = "".join(
        f"<page>{index}{'x' * (index % 50) ** 2}</page>\n" for index in range(25)
    )
    scattered.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    expected = Counter(
        record for text in files.values() for record in extract_expected_records(text)
    )
    assert (
        count_scanned_records(scattered, write_files(tmp_path / "dump", **files))
        == expected
    )


@pytest.mark.parametrize(
    ("suffix", "pack"), [("xml", bytes), ("gz", gzip.compress), ("bz2", bz2.compress)]
)
def test_unclosed_record_at_end_of_file_is_dropped(spark, tmp_path, suffix, pack):
    endings = ["</page>", "</page>\n", "</page", "", "</page><page>"]
    texts = [
        f"<page>same</page><page>{index}</page><page>same{ending}"
        for index, ending in enumerate(endings)
    ]
    texts += ["", "\ufeff<page>marked</page>", "\ufeff<page>marked and open"]
    for index, text in enumerate(texts):
        (tmp_path / f"dump [{index}] 100%.{suffix}").write_bytes(pack(text.encode()))
    assert count_scanned_records(spark, tmp_path) == Counter(
        record for text in texts for record in extract_expected_records(text)
    )


def test_bzip2_dump_is_read_in_parallel(scattered, tmp_path):
    records = [
        f"<page>{random.Random(seed).randbytes(40).hex()}</page>"
        for seed in range(12_000)
    ]
    (tmp_path / "dump.xml.bz2").write_bytes(
        bz2.compress("".join(records).encode(), compresslevel=1)
    )
    scattered.conf.set("spark.sql.files.maxPartitionBytes", 30_000)
    assert count_scanned_records(scattered, tmp_path) == Counter(records)


def test_record_without_end_tag_is_merged_with_next_record(spark, tmp_path):
    dump = write_files(tmp_path / "dump", a="rest</page><page>one <page>two</page>")
    assert count_scanned_records(spark, dump) == {"<page>one <page>two</page>": 1}


def test_record_tags_are_configurable(spark, tmp_path):
    dump = write_files(tmp_path / "dump", a="x «a» <page>y</page> «b»")
    assert count_scanned_records(spark, dump, start_tag="«", end_tag="»") == {
        "«a»": 1,
        "«b»": 1,
    }
    with pytest.raises(ValueError, match="must not be empty"):
        scan_records(spark, dump, end_tag="")


@pytest.mark.parametrize("blocks_per_part", [1, 4, 1000])
def test_restored_part_files_preserve_original_records(
    spark, tmp_path, blocks_per_part
):
    files = {
        name: generate_malformed_xml(seed, 150)
        for seed, name in enumerate(["a.xml", "_b/=c.xml.gz", ""])
    }
    lines = [
        (name, 3 * index - 5, line)
        for name, text in files.items()
        for index, line in enumerate(text.split("\n"))
    ]
    blocks = make_dataframe(spark, lines, SCHEMAS["dump_blocks"])
    restore_dump(blocks, str(tmp_path / "dump"), blocks_per_part=blocks_per_part)
    result = with_original_file_names(
        scan_records(spark, str(tmp_path / "dump")), blocks
    )
    assert rows(result) == sorted(
        (name, record)
        for name, text in files.items()
        for record in extract_expected_records(text)
    )
    assert len(list(tmp_path.rglob("*.txt"))) > 10 or blocks_per_part == 1000
