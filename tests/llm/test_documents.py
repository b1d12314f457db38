"""Test that semi and anti joins by id stay exact even if the shuffle-avoiding bitmap saturates."""

import pytest

from tests.support import create_df, collect_sorted_rows
from tripledger.llm import documents


@pytest.mark.parametrize("words", [1, 1 << 20])
@pytest.mark.parametrize("chosen", [[], [*range(-30, 300, 3), 2**62, 0]])
def test_semi_and_anti_joins_are_exact_complements(spark, monkeypatch, words, chosen):
    monkeypatch.setattr(documents, "_BITMAP_WORDS", words)
    all_rows = [
        (None, "no id"),
        *((n, f"text {n}") for n in range(-50, 200)),
        (2**62, None),
    ]
    docs = create_df(spark, "doc_id BIGINT, text STRING", all_rows)
    ids_df = create_df(spark, "doc_id BIGINT", [(n,) for n in chosen])
    matched_df = documents.semi_join_ids(docs, ids_df)
    unmatched_df = documents.anti_join_ids(docs, ids_df)
    assert collect_sorted_rows(matched_df) == [
        row for row in all_rows if row[0] in chosen
    ]
    assert collect_sorted_rows(unmatched_df) == [
        row for row in all_rows if row[0] not in chosen
    ]
