import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from crowdtone.storage import files
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tests.llm.test_tokens import TOKENIZER_FILES, reference_token_ids
from tests.support import records


def write_labels(folder, labels: dict[int, int]) -> None:
    doc_ids = pa.array(labels.keys(), pa.int64())
    toxic_flags = pa.array(labels.values(), pa.int32())
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": toxic_flags}), folder / "labels.parquet"
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    # "zorp" is a synthetic toxic term.
    labels = {n: int(n % 4 == 0) for n in range(100, 300)}
    rows = [
        make_document(n, generate_text(n, 20) + " zorp" * label, "abc"[n % 3])
        for n, label in labels.items()
    ]
    rows += [
        *corpus.make_edge_case_documents(),
        make_document(12, generate_text(10, 30_000) + " more"),
    ]
    data_dir = corpus.write_documents(tmp_path, rows)
    write_labels(tmp_path, labels)
    docs_df = corpus.add_conflicting_columns(corpus.make_df(spark, rows))
    results = []
    for stage_name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / stage_name))
        docs_df = spark.read.parquet(str(tmp_path / stage_name))
        results.append(corpus.check_and_drop_conflicting_columns(docs_df))

    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, tokenized_ids = map(
        corpus.ids, results
    )
    assert all(row in rows for result in results[:-1] for row in result)
    assert corpus.ids(rows) - non_toxic_ids == {
        n: 1 for n, label in labels.items() if label
    }
    assert non_toxic_ids - exact_dedup_ids == {2: 1, 5: 1, 6: 2, None: 2}
    assert exact_dedup_ids - near_dedup_ids == {3: 1, 12: 1}
    assert (
        mixed_ids != near_dedup_ids
        and mixed_ids <= near_dedup_ids + near_dedup_ids
        and tokenized_ids == mixed_ids
    )
    expected = sorted(
        reference_token_ids(TOKENIZER_FILES[0], row["text"]) for row in results[-2]
    )
    assert sorted(row["token_ids"] for row in results[-1]) == expected


def test_empty_input(spark, tmp_path):
    write_labels(tmp_path, {})
    assert (
        records(corpus_pipeline.run(spark, corpus.write_documents(tmp_path, []))) == []
    )


def test_deletes_intermediate_outputs(spark, tmp_path, monkeypatch):
    input_paths = []

    def passthrough_stage(spark, docs_df, sf_dir):
        input_paths.append(docs_df.inputFiles()[0])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pass_on", passthrough_stage)] * 3)
    rows = [make_document(1, generate_text(1))]
    assert (
        records(corpus_pipeline.run(spark, corpus.write_documents(tmp_path, rows)))
        == rows
    )
    assert [files.exists(spark, path) for path in input_paths] == [True, False, False]
