"""Tests for file, folder and group digests against a pure-Python SHA-256 reference."""

from collections import defaultdict
from hashlib import sha256
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, options, values
from wellbook.operators import digests
from wellbook.operators.digests import (
    compute_file_digests,
    compute_line_digests,
    collect_folder_digest,
    compute_merkle_digests,
)
from wellbook.session import MAX_BLOCK_BYTES


def reference_file_listing(
    folder: Path, subdir: str = ""
) -> list[tuple[str, int, str]]:
    """List the relative path, size and hash of each file that is neither hidden nor empty."""
    paths = [path for path in (folder / subdir).rglob("[!._]*") if path.is_file()]
    contents = {str(path.relative_to(folder)): path.read_bytes() for path in paths}
    return sorted(
        (p, len(data), sha256(data).hexdigest()) for p, data in contents.items() if data
    )


def reference_digest(files: list[tuple[str, int, str]]) -> dict:
    """Return the total size and digest of a small file listing, like `sha256sum | sort | sha256sum`."""
    lines = [f"{digest}  {path}" for path, _, digest in files]
    return {
        "byte_count": sum(size for _, size, _ in files),
        "sha256": reference_node_hash(lines),
    }


def reference_node_hash(lines, prefix_length=0, depth=0):
    if depth < prefix_length:
        branches = defaultdict(list)
        for line in lines:
            branches[sha256(line.encode()).hexdigest()[: depth + 2]].append(line)
        lines = [
            f"{prefix} {reference_node_hash(leaves, prefix_length, depth + 2)}"
            for prefix, leaves in branches.items()
        ]
    return sha256(b"".join(sorted(f"{line}\n".encode() for line in lines))).hexdigest()


def write(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_line_digests_preserve_line_order_across_arrow_batches():
    texts = {
        1: [f"línea {line_no}" for line_no in range(50)],
        2: [""],
        3: ["a\nb", "c"],
    }
    lines = [
        (file_id, line_no, text)
        for file_id in texts
        for line_no, text in enumerate(texts[file_id])
    ]
    contents = {
        file_id: "".join(f"{text}\n" for text in texts[file_id]).encode()
        for file_id in texts
    }
    with options({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = values(compute_line_digests(make_df("source_lines", lines[::-1])))
    assert actual == [
        (f, len(data), sha256(data).hexdigest()) for f, data in contents.items()
    ]


@pytest.mark.parametrize("split_bytes", ["4k", "1m"])
def test_file_digests_match_sha256_without_loading_whole_files(
    spark, tmp_path, split_bytes
):
    rng, folder = Random(1), tmp_path / "a b+c"
    contents = {
        f"k=%2F ñ+/{len(prefix)}-{len(suffix)}.bin": prefix
        + rng.randbytes(20_000)
        + suffix
        for prefix in (b"", b"\xef\xbb\xbf", b"\n\r")
        for suffix in (b"x", b"\r\n", b"\n\n\n")
    }
    write(folder, {**contents, "small": b"1", "empty": b"", "_SUCCESS": b"hidden"})
    limits = {
        MAX_BLOCK_BYTES: "1000",
        "spark.sql.sources.binaryFile.maxLength": "1000",
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with options(limits):
        assert values(
            compute_file_digests(spark, str(folder))
        ) == reference_file_listing(folder)
    assert collect_folder_digest(spark, f"file://{folder}/") == reference_digest(
        reference_file_listing(folder)
    )


def test_compressed_files_are_hashed_without_decompression(spark, tmp_path):
    spark.range(5000).write.json(str(tmp_path / "rows"), compression="gzip")
    with options({MAX_BLOCK_BYTES: "10"}):
        assert values(
            compute_file_digests(spark, str(tmp_path))
        ) == reference_file_listing(tmp_path)


def test_large_compressed_files_are_hashed_without_loading_whole_files(spark, tmp_path):
    for codec in ("gzip", "bzip2"):
        spark.range(9000, numPartitions=1).write.json(
            str(tmp_path / codec), compression=codec
        )
    # Synthetic files: the names suggest compression, but the contents are not compressed.
    random_bytes = Random(2).randbytes(20_000)
    write(
        tmp_path,
        {
            "a.zstd": random_bytes,
            "b.GZ": random_bytes + b"\n",
            "c.gz.txt": random_bytes,
            "d.gz": b"1",
        },
    )
    limits = {
        MAX_BLOCK_BYTES: "1000",
        "spark.sql.sources.binaryFile.maxLength": "1000",
        "spark.sql.files.maxPartitionBytes": "8k",
    }
    with options(limits):
        assert values(
            compute_file_digests(spark, str(tmp_path))
        ) == reference_file_listing(tmp_path)


def test_folder_digest_depends_on_relative_paths_and_line_order_but_not_location(
    spark, tmp_path
):
    variants = {
        "original": {"s=a/part": b"1\n2\n", "s=b/part": b"3\n"},
        "copy": {"s=a/part": b"1\n2\n", "s=b/part": b"3\n"},
        "reordered": {"s=a/part": b"2\n1\n", "s=b/part": b"3\n"},
        "exchanged": {"s=b/part": b"1\n2\n", "s=a/part": b"3\n"},
    }
    actual = [
        collect_folder_digest(spark, write(tmp_path / name, variants[name]))
        for name in variants
    ]
    assert actual[0] == actual[1] and len({digest["sha256"] for digest in actual}) == 3


def test_lenient_mode_returns_null_hash_on_checksum_failure(spark, out):
    spark.range(1, numPartitions=1).write.json(out)
    (part_file,) = Path(out).glob("*.json")
    part_file.write_text('{"id":1}\n')
    assert values(compute_file_digests(spark, out, lenient=True)) == [
        (part_file.name, 9, None)
    ]


def test_lenient_mode_returns_null_hash_when_large_file_fails_mid_read(spark, out):
    spark.range(50_000, numPartitions=1).write.json(out)
    (part_file,) = Path(out).glob("*.json")
    part_file.write_text(part_file.read_text().replace("49999", "49990"))
    with options({MAX_BLOCK_BYTES: "1000"}):
        actual = values(compute_file_digests(spark, out, lenient=True))
    assert actual == [(part_file.name, part_file.stat().st_size, None)]


def test_group_digest_ignores_row_order_but_counts_duplicates():
    groups = {"ab": "ab", "ba": "ba", "aab": "aab", None: "abb"}
    df = make_df(
        "k string, v string", [(key, v) for key in groups for v in groups[key]]
    )
    assert values(compute_merkle_digests(df, ["k"], col("v"))) == [
        (None, reference_node_hash(["a", "b *2"])),
        ("aab", reference_node_hash(["a *2", "b"])),
        ("ab", reference_node_hash("ab")),
        ("ba", reference_node_hash("ab")),
    ]


@pytest.mark.parametrize(
    "node_leaves, sizes", [(4096, (4096, 4097)), (2, (2, 512, 513))]
)
def test_large_group_is_hashed_as_merkle_tree(as_if_huge, node_leaves, sizes):
    df = make_df(
        "k int, v string, n int", [(n, str(v), 1) for n in sizes for v in range(n)]
    )
    with patch.object(digests, "_NODE_LEAVES", node_leaves):
        actual = values(compute_merkle_digests(df, ["k"], col("v"), ["n"]))
    assert actual == [
        (n, n, reference_node_hash(map(str, range(n)), 2 * level))
        for level, n in enumerate(sizes)
    ]


@pytest.mark.parametrize("name, most_bytes", [("rows.json", 0), ("rows", 2048)])
def test_file_larger_than_split_is_shuffled_in_small_chunks_or_not_at_all(
    spark, tmp_path, name, most_bytes
):
    map_to_rows = digests._map_to_rows
    captured_dfs = []

    def spy_map_to_rows(*args, **kwargs):
        captured_dfs.append(map_to_rows(*args, **kwargs))
        return captured_dfs[-1]

    folder = write(tmp_path, {name: b"".join(b'{"id":%d}\n' % n for n in range(9000))})
    limits = {MAX_BLOCK_BYTES: "1000", "spark.sql.files.maxPartitionBytes": "32k"}
    with options(limits), patch.object(digests, "_map_to_rows", spy_map_to_rows):
        assert values(compute_file_digests(spark, folder)) == reference_file_listing(
            tmp_path
        )
        assert (
            max(len(chunk.content or b"") for chunk in captured_dfs[0].collect())
            == most_bytes
        )
