"""Test the distributed separator scan against a sequential scan of each file."""

import numpy as np
import pytest

from tallyguard.llm.token_counts import count_tokens

SEPARATOR = 0x0101

# In none.bin, the bytes spanning two adjacent token IDs match the separator.
FILES = {
    "blocks.bin": [SEPARATOR, SEPARATOR, *[7] * 9000, SEPARATOR, 8, 9, SEPARATOR],
    "cut.bin": [1, SEPARATOR, 2, 3],
    "none.bin": [0x0100, 0x0001, 0x0100],
    "empty.bin": [],
    "many.bin": np.random.default_rng(0)
    .integers(SEPARATOR, SEPARATOR + 5, 500)
    .tolist(),
}


def compute_expected_documents(file_name, ids):
    start, rows = 0, []
    for position, token in enumerate(ids):
        if token == SEPARATOR:
            rows.append((file_name, len(rows), start, position - start, True))
            start = position + 1
    return rows + [(file_name, len(rows), start, len(ids) - start, False)] * (
        start < len(ids)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 2), (">u4", 7), ("<u2", 10**6)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    token_dir = tmp_path / "token files"
    token_dir.mkdir()
    for name, ids in FILES.items():
        np.array(ids, dtype).tofile(token_dir / name)
    counts_df = count_tokens(
        spark, str(token_dir), SEPARATOR, dtype=dtype, block_tokens=block_tokens
    )
    actual = [(row.file.rpartition("/")[2], *row[1:]) for row in counts_df.collect()]
    assert sorted(actual) == sorted(
        row
        for name, ids in FILES.items()
        for row in compute_expected_documents(name, ids)
    )


def test_accepts_empty_directory_and_rejects_truncated_file(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR).collect() == []
    (tmp_path / "odd.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole 2-byte ids"):
        count_tokens(spark, str(tmp_path), SEPARATOR)
