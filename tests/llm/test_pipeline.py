"""End-to-end pipeline tests on a synthetic corpus. Its only toxic word is made up."""

import hashlib

import corpus_pipeline
from tests.llm.support import make_documents, generate_text
from tests.support import table
from uptake.llm import corpus


def write_corpus(spark, output_dir, rows):
    labels = [
        (doc_id, None, int("grobnik" in (text or "")))
        for doc_id, text, *_ in rows[:300]
    ]
    make_documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    table(spark, corpus.SCHEMAS["labels"], labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (n, generate_text(n, 30) + " grobnik" * (n % 4 == 0), "en", f"src{n % 20}")
        for n in range(340)
    ]
    long_text = generate_text(1000, 20_000)
    rows += [
        (400, rows[1][1].replace("a", "A")),
        (401, long_text),
        (402, f"{long_text} more"),
        rows[2],
    ]
    rows += [(403, None), (404, ""), (None, generate_text(1001, 30))]
    write_corpus(spark, tmp_path, rows)
    docs, ids_by_stage = corpus.read(spark, tmp_path, "documents"), []
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = corpus.stored(stage(spark, docs, tmp_path), name)
        ids_by_stage.append([row.doc_id for row in docs.collect()])

    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, tokenized_ids = (
        ids_by_stage
    )
    assert set(non_toxic_ids) == {row[0] for row in rows} - set(range(0, 340, 4))
    assert set(non_toxic_ids) - set(exact_dedup_ids) == {1, 403} and len(
        exact_dedup_ids
    ) == len(set(exact_dedup_ids))
    assert set(exact_dedup_ids) - set(near_dedup_ids) == {402}
    assert set(mixed_ids) <= set(near_dedup_ids) and sorted(
        mixed_ids, key=str
    ) != sorted(near_dedup_ids, key=str)
    assert sorted(tokenized_ids, key=str) == sorted(mixed_ids, key=str)
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    for row in docs.collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id]).hexdigest()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
