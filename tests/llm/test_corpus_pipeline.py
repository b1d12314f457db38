import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    get_texts_by_id,
    make_edge_case_corpus,
    random_text,
)
from tests.llm.test_packing import reference_token_ids
from tests.support import create_df, local_path, collect_sorted_rows
from tripledger.session import shared_folder
from tripledger.sources.datasets import dataset_path
from tripledger.sources.scratch import tidy_up

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# The ids each cleaning stage drops when run on the full edge-case corpus.
DROPPED_IDS_BY_STAGE = {
    "language_id": {1, 2, 3},
    "near_duplicates": {5, 2**63 - 1},
    "substring_dedup": {5},
}


def table(spark, corpus, lang="xx"):
    rows = [
        (doc_id, text, lang if doc_id != 4 else None, None, len(text or ""))
        for doc_id, text in corpus
    ]
    return create_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def test_pipeline_applies_all_stages_and_cleans_up_scratch_files(spark, tmp_path):
    base_text = random_text(1, 200)
    passage = random_text(2, 60)
    unique_text = random_text(3, 100)
    corpus = [
        (1, f"{base_text}\n{passage}"),
        (2, f"{base_text}\n{passage} more"),
        (3, "12 34"),
    ]
    corpus += [(4, f"{unique_text}\n{passage}\nThe end."), (5, passage)]
    table(spark, corpus).write.parquet(dataset_path(str(tmp_path), "documents"))

    scratch_dir = local_path(shared_folder(spark))
    files_before = set(scratch_dir.rglob("*.parquet"))
    with tidy_up():
        pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    } == {
        1: [*reference_token_ids(f"{base_text}\n{passage}"), 2],
        4: [*reference_token_ids(f"{unique_text}\nThe end."), 2],
    }
    assert set(scratch_dir.rglob("*.parquet")) == files_before


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_cleaning_stages_handle_edge_cases(spark, name):
    cleaned_df = dict(STAGES)[name](spark, table(spark, make_edge_case_corpus()), "")
    assert cleaned_df.dtypes == table(spark, []).select(*DOCUMENT_COLUMNS).dtypes
    rows = collect_sorted_rows(cleaned_df)
    texts = get_texts_by_id(make_edge_case_corpus())
    assert [row[0] for row in rows] == [
        doc_id for doc_id in texts if doc_id not in DROPPED_IDS_BY_STAGE[name]
    ]
    changed_ids = {doc_id for doc_id, text, *_ in rows if text != texts[doc_id]}
    assert changed_ids == ({6, 11} if name == "substring_dedup" else set())
    assert all(n_chars == len(text or "") for _, text, _, _, n_chars in rows)


def test_packing_stage_handles_edge_cases(spark):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, table(spark, make_edge_case_corpus()), ""
    )
    expected = [
        (doc_id, len(reference_token_ids(text)) + 1)
        for doc_id, text in get_texts_by_id(make_edge_case_corpus()).items()
    ]
    assert collect_sorted_rows(pieces_df.groupBy("doc_id").sum("length")) == expected


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = table(spark, [(1, "word"), (2, "123"), (3, None)], lang=None)
    assert [
        row[0]
        for row in collect_sorted_rows(
            corpus_pipeline.keep_known_languages(spark, docs, "")
        )
    ] == [1]


def test_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(dataset_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
