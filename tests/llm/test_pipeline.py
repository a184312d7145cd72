import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, to_multiset, edge_case_documents
from tests.llm.test_packing import expected_pieces, validated_sequence_lengths
from tickerloom.llm.documents import read_documents
from tickerloom.llm.staging import staged


@pytest.fixture(scope="module")
def stages(spark, corpus_dir, corpus):
    """Return the input and each stage's output for a corpus with injected test cases. The email address is fake."""
    source_doc_id = max(corpus, key=lambda doc_id: len(set(corpus[doc_id].split())))
    words = corpus[source_doc_id].split()
    injected_docs = [
        (1000, "Съешь же ещё этих мягких французских булок"),
        (1001, "".join(corpus[source_doc_id].split(" ", 1))),
        (1002, " ".join([*words[:-1], "changed"])),
        (1003, " ".join(words[::-1]) + " jane [at] example [dot] com"),
    ]
    edge_cases = [
        (doc_id and doc_id + 2000, text) for doc_id, text in edge_case_documents()
    ]
    docs_df = read_documents(spark, corpus_dir).unionByName(
        spark.createDataFrame(injected_docs + edge_cases, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    results = {
        "input": staged(
            docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))),
            "input",
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = staged(stage(spark, [*results.values()][-1], corpus_dir), name)
    return results


def test_injected_documents_are_dropped_at_expected_stages(stages):
    injected_ids = {
        name: {row.doc_id for row in df.collect()} & {*range(1000, 1004)}
        for name, df in stages.items()
    }

    assert injected_ids["language_id"] == {1001, 1002, 1003}
    assert injected_ids["exact_dedup"] == {1002, 1003}
    assert injected_ids["near_dedup"] == injected_ids["packing"] == {1003}
    assert stages["language_id"].filter("doc_id < 1000").count() >= 198


def test_stages_before_packing_preserve_input_schema(stages):
    assert all(
        df.dtypes == stages["input"].dtypes
        for name, df in stages.items()
        if name != "packing"
    )


def test_packing_uses_redacted_text(stages, tokenizer):
    redacted = stages["pii"].collect()
    pieces = stages["packing"].collect()

    assert len(redacted) == stages["near_dedup"].count()
    assert all(
        "@" not in row.text and "[at]" not in row.text and row.n_chars == len(row.text)
        for row in redacted
    )
    assert validated_sequence_lengths(pieces, 2048)
    assert to_multiset(
        (row.doc_id, row.start, row.length, row.doc_tokens, row.ids) for row in pieces
    ) == to_multiset(expected_pieces((row[:2] for row in redacted), tokenizer, 2048))


def test_empty_corpus_produces_no_sequences(spark, corpus_dir, tmp_path):
    read_documents(spark, corpus_dir).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
