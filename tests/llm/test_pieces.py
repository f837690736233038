import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgate.llm.pieces import separator_pattern, iter_chunks


@pytest.mark.parametrize(
    "cut_before",
    [separator_pattern(b" \n"), rb"(?<=[ \n])"],
    ids=["before spaces", "after spaces"],
)
@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text("aé🙂 \n", max_size=30)), st.integers(1, 20))
def test_chunking_is_lossless_and_preserves_word_boundaries(
    cut_before, texts, chunk_size
):
    chunks_by_row = [[] for _ in texts]
    n_completed_rows = 0
    for chunk in iter_chunks(pa.array(texts, pa.string()), cut_before, chunk_size):
        n_completed_rows += len(chunk.texts) * chunk.is_last
        for row_chunks, text in zip(
            chunks_by_row[chunk.rows], chunk.texts.to_pylist(), strict=True
        ):
            row_chunks.append(text)
    assert list(map("".join, chunks_by_row)) == [
        text or "" for text in texts
    ] and n_completed_rows == len(texts)
    assert [" ".join(row_chunks).split() for row_chunks in chunks_by_row] == [
        (text or "").split() for text in texts
    ]
