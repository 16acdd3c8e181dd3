"""End-to-end CLI tests, from raw input files to report tables."""

import pytest

from crowdtone.cli import main
from crowdtone.sinks.targets import COMMENTS, FolderTarget
from crowdtone.storage.tables import Snapshot
from tests.samples import (
    GAZETTEER,
    LEXICON,
    make_delivery,
    make_df,
    write_input_tables,
    make_page,
    make_thread,
)
from tests.support import values

URL = "https://video.example/watch?v=v"


# NOTE: The --model argument in test_batch_commands_process_input_tables still refers to this
# function as load_cheerful_service and must be updated for the lookup to resolve.
def load_cheerful_service():
    return lambda texts: [{"document_sentiment_score": 0.9} for _ in texts]


@pytest.fixture
def crowdtone(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands "@" to their directory."""
    comments = [
        make_delivery(1, "a", text="Good AUDIO"),
        make_delivery(2, "b", text="audio", author="bo"),
    ]
    write_input_tables(
        tmp_path / "data", lexicon=LEXICON, gazetteer=GAZETTEER, video_comments=comments
    )
    pages = [
        make_page(1, make_thread("a", "I love Ada")),
        make_page(2, make_thread("b", "sad"), video="other"),
    ]
    make_df(spark, "thread_pages", pages).write.json(str(tmp_path / "pages"))
    request = {"http": {"method": "POST"}, "video_id": "v", "id": "c", "text": "hate"}
    make_df(spark, "relay_requests", [request, request]).write.json(
        str(tmp_path / "requests")
    )
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_pipeline_runs_stage_by_stage(spark, tmp_path, crowdtone, capsys):
    crowdtone(f"collect --urls {URL} --pages @pages --topic @topic --folder @collector")
    assert "accepted_comments=1" in capsys.readouterr().out
    crowdtone(
        "follow --pages @pages --topic @topic --folder @collector --progress @following"
    )
    crowdtone("relay --requests @requests --topic @topic --progress @relaying")
    crowdtone("prepare --target @tables")
    crowdtone(
        "enrich --topic @topic --target @tables --word-lists @data --progress @enriching"
    )
    crowdtone("refresh --tables @tables --folder @dashboard")
    headlines_df = Snapshot(spark, str(tmp_path / "dashboard")).read("headlines")
    actual = values(headlines_df, "video_id", "comments", "top_entity")
    assert actual == [("other", 1, None), ("v", 2, "Ada")]


def test_streaming_report_includes_only_tracked_videos(spark, tmp_path, crowdtone):
    crowdtone(
        f"follow --urls {URL} --pages @pages --topic @topic --folder @seen --progress @one"
    )
    crowdtone(
        "hourly --topic @topic --report @hours --word-lists @data --progress @other"
    )
    crowdtone("curve --report @hours --output @curve")
    curve_df = spark.read.parquet(str(tmp_path / "curve"))
    assert values(curve_df, "video_id", "mean_score") == [("v", 0.9)]


def test_full_pipeline_is_idempotent(spark, tmp_path, crowdtone, capsys):
    for _ in range(2):
        crowdtone(
            f"run --urls {URL} --pages @pages --word-lists @data --folder @system"
        )
    assert capsys.readouterr().out.count("2024-01-10") == 2
    assert (
        FolderTarget(spark, str(tmp_path / "system/tables"))
        .table(COMMENTS)
        .read()
        .count()
        == 1
    )


def test_batch_commands_process_input_tables(spark, tmp_path, crowdtone):
    crowdtone(
        "search audio --data @data --where author bo --since 2024-01-10 --output @found"
    )
    crowdtone("query score_sentiment --data @data --output @scores")
    crowdtone(
        f"ask analyses --data @data --model {__name__}:load_cheerful_service --folder @asked"
    )
    crowdtone("export --data @data --folder @export")
    crowdtone("compact --deliveries @data/video_comments.parquet --folder @compacted")
    assert values(spark.read.parquet(str(tmp_path / "found")), "id") == ["b"]
    assert values(spark.read.parquet(str(tmp_path / "scores")), "sentiment_score") == [
        0.0,
        0.6,
    ]
    assert spark.read.parquet(str(tmp_path / "asked")).count() == 2
    assert Snapshot(spark, str(tmp_path / "export")).exists()
    assert Snapshot(spark, str(tmp_path / "compacted")).read("comments").count() == 2


def test_saved_model_scores_new_comments(spark, tmp_path, crowdtone, folders):
    crowdtone(f"query train_emotion_model --data {folders['realistic']} --keep @model")
    crowdtone("predict emotion --data @data --trained @model --output @predicted")
    predictions_df = spark.read.parquet(str(tmp_path / "predicted"))
    assert values(predictions_df, "text", "predicted_emotion")[0] == (
        "Good AUDIO",
        "approval",
    )
    with pytest.raises(SystemExit, match="writes nothing"):
        crowdtone("query top_tokens --data @data --keep @nothing")
