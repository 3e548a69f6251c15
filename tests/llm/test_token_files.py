import numpy as np
import pytest

from tests.llm import made_up
from trendmill.llm.token_files import count_tokens, list_token_files

EOS_TOKEN_ID = 0x0100


def expected_document_rows(token_ids: list[int]) -> list[tuple]:
    rows, start = [], 0
    for offset, token_id in enumerate(token_ids):
        if token_id == EOS_TOKEN_ID:
            rows.append((len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens"), [(2, 7), (4, 64), (2, 1 << 20)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, rng, tmp_path, token_bytes, block_tokens
):
    tokens_by_file = {
        "mixed": rng.choices([EOS_TOKEN_ID, 0, 1, 65535], [1, 3, 3, 3], k=500),
        "long one%20": [5] * 3000 + [EOS_TOKEN_ID] + [6] * 2000 + [EOS_TOKEN_ID],
        "only_separators": [EOS_TOKEN_ID] * 15,
        "no_separator": [0, 1] * 40,
        "on_the_edges": ([1] * 6 + [EOS_TOKEN_ID]) * 3 + [EOS_TOKEN_ID] + [1] * 6,
        "empty": [],
    }
    for name, token_ids in tokens_by_file.items():
        partial_token = b"\x07" * (name == "mixed")
        (tmp_path / name).write_bytes(
            np.array(token_ids, f"<u{token_bytes}").tobytes() + partial_token
        )
    files_df = list_token_files(spark, str(tmp_path))
    invalid_df = spark.createDataFrame(
        [(None, 4), ("file:/gone", None)], "path string, length long"
    )
    files_df = made_up.with_extra_columns(
        files_df.union(files_df).union(invalid_df), "block ends n_tokens"
    )

    rows = count_tokens(files_df, EOS_TOKEN_ID, token_bytes, block_tokens).collect()
    assert sorted((row.path.rpartition("/")[2], *row[1:]) for row in rows) == sorted(
        ((tmp_path / name).as_uri().rpartition("/")[2], *document)
        for name, token_ids in tokens_by_file.items()
        for document in expected_document_rows(token_ids)
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID).collect()
        == []
    )


def test_rejects_separator_outside_token_id_range(spark, tmp_path):
    with pytest.raises(ValueError):
        count_tokens(list_token_files(spark, str(tmp_path)), separator=1 << 16)
