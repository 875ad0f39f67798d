"""End-to-end tests for the corpus pipeline and its chained stages."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    document,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)
from ticketloom.llm.queries import PIECE_MODEL_FILE


def make_data_folder(data_dir, documents_df, labels):
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), "int32"),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    return str(data_dir)


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, tmp_path):
    # Both high- and low-quality texts are synthetic. The minority source is upsampled 3x.
    texts = {doc_id: generate_text(doc_id, 400) for doc_id in range(1, 140)}
    texts |= {
        doc_id: generate_text(doc_id).replace(" ", "!! ").upper()
        for doc_id in range(200, 230)
    }
    long_text = generate_text(0, 4_000)
    texts |= {
        300: generate_text(300),
        301: generate_text(300).capitalize(),
        302: long_text,
        303: long_text + " ka",
    }
    rows = [
        document(doc_id, text, "b" if doc_id < 140 else "a")
        for doc_id, text in texts.items()
    ]
    labels = {doc_id: int(doc_id < 200) for doc_id in texts if doc_id < 225}

    result = corpus_pipeline.run(
        spark, make_data_folder(tmp_path, make_documents_df(spark, rows), labels)
    ).collect()
    id_counts = Counter(row.doc_id for row in result)
    assert {doc_id: count for doc_id, count in id_counts.items() if doc_id >= 200} == {
        301: 3,
        302: 3,
    }
    assert 110 < sum(count for doc_id, count in id_counts.items() if doc_id < 200) < 125
    reference_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL_FILE)
    )
    assert all(
        row.lossless and row.ids == reference_tokenizer.encode(texts[row.doc_id])
        for row in result
    )


def test_stages_handle_edge_cases_and_preserve_schema(spark, odd, tmp_path):
    data_dir = make_data_folder(tmp_path, odd, {})
    docs = odd
    row_counts = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == odd.dtypes
        docs = stage(spark, docs, data_dir).checkpoint()
        row_counts.append(docs.count())
    assert (
        row_counts[:3] == [len(make_edge_case_rows()), 11, 10]
        and row_counts[3] == row_counts[4] > 0
    )


def test_empty_input_produces_empty_output(spark, empty, tmp_path):
    assert (
        corpus_pipeline.run(spark, make_data_folder(tmp_path, empty, {})).collect()
        == []
    )
