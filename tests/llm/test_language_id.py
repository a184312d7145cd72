import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_documents
from tickerloom.llm import language_id, queries
from tickerloom.llm.documents import read_documents


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return language_id.fit_language_model(
        read_documents(spark, corpus_dir), sample_per_language=100
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    rows = (
        queries.predicted_languages(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )

    held_out = [row for row in rows if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.01
    assert all(0 <= row.score <= 1 for row in rows)


def test_frequent_language_has_multiple_unit_norm_centroids(model):
    assert 1 < list(model.languages).count("en") <= 4
    assert np.linalg.norm(model.centroids, axis=1) == pytest.approx(1, abs=1e-4)


def test_rejects_texts_matching_no_known_language(spark, model, corpus):
    # The gibberish string is synthetic test data.
    unknown_texts = [
        "Съешь же ещё этих мягких французских булок",
        "日本語の文章です",
        "qxzj kvvpq zzxkq jjqwv xkcdq pzzvk wqjxx",
    ]
    non_alpha_texts = [None, "", "123 !?", "\u0301"]
    docs = make_documents_df(
        spark,
        [(0, corpus[0]), *enumerate(unknown_texts + non_alpha_texts, 1)],
        clashing=True,
    )

    rows = language_id.identify_languages(docs, model).sort("doc_id").collect()
    filtered = language_id.drop_unknown_languages(docs, model)

    assert [row.rejected for row in rows] == [False] + [True] * 7
    assert [row.lang_pred == "und" for row in rows] == [False] * 4 + [True] * 4
    assert filtered.collect() == docs.filter("doc_id = 0").collect()


def test_short_text_with_one_unknown_word_is_not_rejected(spark, model, corpus):
    # The appended out-of-vocabulary word is synthetic test data.
    vocabularies = (list(dict.fromkeys(text.split())) for text in corpus.values())
    texts = [
        " ".join([*words[:8], "kqzvjx"]) for words in vocabularies if len(words) >= 8
    ]

    assert (
        language_id.identify_languages(
            make_documents_df(spark, list(enumerate(texts))), model
        )
        .filter("rejected")
        .isEmpty()
    )
    assert model.idf.max() < 5


def test_ngram_counts_ignore_case_non_letters_and_other_texts_in_batch():
    single = language_id.ngram_counts(pa.array(["ÉTÉ, été!"]))
    batched = language_id.ngram_counts(pa.array(["", "été été", "42", "other"]))

    assert batched.sizes.tolist() == [0, 7, 0, 11]
    assert (
        batched.features[:7].tolist() == single.features.tolist()
        and single.values.tolist() == [2] * 7
    )


@pytest.mark.parametrize(
    "label, languages",
    [("nullif(doc_id % 2, 0)", {"1", "und"}), ("string(NULL)", {"und"})],
)
def test_classifies_every_row_despite_edge_cases_and_null_labels(
    spark, label, languages
):
    docs = make_documents_df(spark, edge_case_documents(), clashing=True).withColumn(
        "lang", expr(label)
    )

    rows = language_id.identify_languages(
        docs, language_id.fit_language_model(docs)
    ).collect()

    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in edge_case_documents()
    )
    assert {row.lang_pred for row in rows} == languages
    assert not any(row.rejected for row in rows if row.doc_id == 7)
