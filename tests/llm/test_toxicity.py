import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from crowdtone.llm import queries
from crowdtone.llm.factorization import FactorizationMachine
from crowdtone.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tests.support import assert_same_rows, records

LABELS_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy(spark):
    data_dir = corpus.get_test_data_dir("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in corpus.stored(data_dir, "labels")}
    rows = records(queries.toxicity_scores(spark, data_dir))
    assert corpus.ids(rows) == corpus.ids(corpus.stored(data_dir))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows
    )
    clean_predictions, toxic_predictions = (
        [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) > 0.85 and np.mean(clean_predictions) < 0.01


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    original_dir = corpus.get_test_data_dir("sf0.001")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in corpus.stored(original_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    modified_dir = corpus.write_documents(tmp_path, corpus.stored(original_dir)[::-1])
    expected = records(queries.toxicity_scores(spark, original_dir))
    assert_same_rows(queries.toxicity_scores(spark, modified_dir), expected)


def test_factorization_machine_learns_nonlinear_feature_interactions():
    rng = np.random.default_rng(0)
    feature_a, feature_b = rng.integers(2, size=(2, 2_000))
    noise = [rng.choice(200, 8, replace=False) + 10 for _ in feature_a]
    features = pa.array(
        [[a, 2 + b, *noise_ids] for a, b, noise_ids in zip(feature_a, feature_b, noise)]
    )
    labels = (feature_a == feature_b).astype(int)
    model = FactorizationMachine.fit(features[:1_500], labels[:1_500])
    assert ((model.predict(features[1_500:]) >= 0.5) == labels[1_500:]).mean() > 0.97


def test_handles_edge_case_documents_and_labels(spark):
    # "zorp" is a synthetic toxic term.
    examples = [
        make_document(100 + n, generate_text(100 + n, 20) + " Zorp!" * (n % 4 == 0))
        for n in range(200)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (5, None),
        (100, 0),
    ]
    clean_rows = corpus.make_edge_case_documents()
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    model = train_toxicity(corpus.make_df(spark, examples + clean_rows), labels)
    rows = [
        *clean_rows,
        make_document(12, generate_text(12, 20) + " " * 100_000 + "zorp"),
    ]
    filtered_df = drop_toxic(
        corpus.add_conflicting_columns(corpus.make_df(spark, rows)), model
    )
    assert_same_rows(corpus.check_and_drop_conflicting_columns(filtered_df), clean_rows)
    assert score_toxicity(corpus.make_df(spark, []), model).isEmpty()


def test_empty_labels_give_constant_score_below_threshold(spark):
    documents = corpus.make_df(spark, corpus.make_edge_case_documents())
    model = train_toxicity(documents, spark.createDataFrame([], LABELS_SCHEMA))
    [score] = {row.score for row in score_toxicity(documents, model).collect()}
    assert 0 < score < 0.5


def test_max_rows_limits_training_sample(spark):
    documents = corpus.make_df(
        spark, [make_document(n, f"w{n} w{n + 1}") for n in range(300)]
    )
    labels = spark.createDataFrame([(n, n % 2) for n in range(300)], LABELS_SCHEMA)
    assert 0 < len(train_toxicity(documents, labels, max_rows=100).terms) < 100
