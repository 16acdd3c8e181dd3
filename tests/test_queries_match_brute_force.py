"""Compare exact queries that SQL cannot express with row-by-row Python implementations."""

import html
import re
from datetime import UTC, date, datetime
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq

from tests.support import (
    assert_same_rows,
    group_rows_by,
    parametrize_queries,
    records,
    run_named_sql,
)

REQUIRED_FIELDS = ("authorDisplayName", "textDisplay", "publishedAt", "likeCount")


def table(data_dir: str, name: str) -> list[dict]:
    return records(pq.read_table(f"{data_dir}/{name}.parquet"))


def threads_as_received(data_dir: str):
    """Deduplicate pages and yield their threads, oldest first, as (page, position, item, snippet)."""
    pages = {page["fetch_id"]: page for page in table(data_dir, "thread_pages")}
    for _, page in sorted(pages.items()):
        for position, item in reversed(list(enumerate(page["items"] or []))):
            snippet = item = item or {}
            for field in ("snippet", "topLevelComment", "snippet"):
                snippet = snippet.get(field) or {}
            yield page, position, item, snippet


def html_to_text(markup: str) -> str:
    lines = []
    for line in html.unescape(markup).split("\n"):
        *segments, tail = line.split(">")
        lines.append(
            "".join(s.partition("<")[0] if "<" in s else s + ">" for s in segments)
            + tail
        )
    return "\n".join(lines)


def expected_collected_comments(
    data_dir: str, video_ids: set | None = None
) -> list[dict]:
    comments = {}
    for page, _, item, snippet in threads_as_received(data_dir):
        is_complete = None not in [
            item.get("id"),
            *(snippet.get(field) for field in REQUIRED_FIELDS),
        ]
        is_watched = video_ids is None or page["video_id"] in video_ids
        if is_complete and is_watched and item["id"] not in comments:
            comments[item["id"]] = {
                "video_id": page["video_id"],
                "type": "comment",
                "id": item["id"],
                "published_at": snippet["publishedAt"],
                "author": snippet["authorDisplayName"],
                "text": html_to_text(snippet["textDisplay"]),
                "like_count": snippet["likeCount"],
            }
    return list(comments.values())


def get_watched_video_ids(data_dir: str) -> set:
    return {row["video_id"] for row in run_named_sql("extract_video_ids", data_dir)}


def make_lexicon_scorer(data_dir: str):
    polarity = {row["word"]: row["polarity"] for row in table(data_dir, "lexicon")}

    def score_text(text: str) -> float | None:
        if not text.strip():
            return None
        tokens = re.findall(r"[a-z0-9_]+|[.!?]", text.lower())
        token_scores = [
            polarity[token] * (-1 if prev_token in ("not", "no", "never", "t") else 1)
            for prev_token, token in zip(["", *tokens], tokens)
            if token in polarity
        ]
        return sum(token_scores) / (1000 * len(token_scores)) if token_scores else 0.0

    return score_text


def parse_utc_date(text: str) -> date | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text
    ):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(UTC).date()
    except ValueError:
        return None


@parametrize_queries("clean_comment_text")
def test_clean_comment_text(result, data_dir):
    expected = [
        {
            "fetch_id": page["fetch_id"],
            "position": position,
            "decoded": html.unescape(snippet["textDisplay"]),
            "text": html_to_text(snippet["textDisplay"]),
        }
        for page, position, _, snippet in threads_as_received(data_dir)
        if snippet.get("textDisplay") is not None
    ]
    assert_same_rows(result, expected)


@parametrize_queries("collect_new_comments")
def test_collect_new_comments(result, data_dir):
    seen_ids = {row["id"] for row in table(data_dir, "seen_ids")}
    assert_same_rows(
        result,
        [
            row
            for row in expected_collected_comments(data_dir)
            if row["id"] not in seen_ids
        ],
    )


@parametrize_queries("urls_to_daily_sentiment")
def test_urls_to_daily_sentiment(result, data_dir):
    score_text = make_lexicon_scorer(data_dir)
    gazetteer = {
        row["word"]: (row["name"], row["type"]) for row in table(data_dir, "gazetteer")
    }
    texts_by_video_day = {}
    for row in expected_collected_comments(data_dir, get_watched_video_ids(data_dir)):
        texts_by_video_day.setdefault(
            (row["video_id"], parse_utc_date(row["published_at"])), []
        ).append(row["text"])
    expected = []
    for (video_id, day), texts in texts_by_video_day.items():
        scores = [score for score in map(score_text, texts) if score is not None]
        word_lists = [re.findall("[a-z0-9_]+", text.lower()) for text in texts]
        expected.append(
            {
                "video_id": video_id,
                "day": day,
                "comments": len(texts),
                "scored": len(scores),
                "positive": sum(score > 0.2 for score in scores),
                "negative": sum(score < -0.2 for score in scores),
                # The report reads the comment table, which stores 32-bit scores.
                "mean_score": fmean(np.float32(scores).tolist()) if scores else None,
                "entity_rows": sum(
                    len({gazetteer[w] for w in words if w in gazetteer})
                    for words in word_lists
                ),
            }
        )
    assert expected
    assert_same_rows(result, expected)


@parametrize_queries("reply_sentiment")
def test_reply_sentiment(result, data_dir):
    score_text = make_lexicon_scorer(data_dir)
    expected = {}
    for _, _, item, snippet in threads_as_received(data_dir):
        for reply in filter(
            None, reversed((item.get("replies") or {}).get("comments") or [])
        ):
            key = (item["id"], reply["id"])
            markup = (reply["snippet"] or {}).get("textDisplay")
            if None in (*key, markup) or key in expected:
                continue
            scores = score_text(html_to_text(markup)), score_text(
                html_to_text(snippet.get("textDisplay") or "")
            )
            is_opposed = None not in scores and min(scores) < -0.2 and max(scores) > 0.2
            columns = "thread_id", "reply_id", "reply_score", "thread_score", "opposed"
            expected[key] = dict(zip(columns, (*key, *scores, is_opposed)))
    assert any(row["opposed"] for row in expected.values())
    assert_same_rows(result, expected.values())


@parametrize_queries("score_with_model")
def test_score_with_model(result, data_dir):
    labels = ["very negative", "negative", "neutral", "positive", "very positive"]

    def predict(text: str | None) -> tuple:
        if not (text or "").strip():
            return None, None, None, "Empty text"
        if len(text) > 2000:
            return None, None, None, "text too long"
        signs = [1.0 if char == "!" else -1.0 for char in text if char in "!?"]
        score = sum(signs) / len(signs) if signs else 0.0
        label = labels[
            (score >= -0.6) + (score >= -0.2) + (score > 0.2) + (score > 0.6)
        ]
        return score, float(len(signs)), label, None

    columns = "id", "sentiment_score", "sentiment_magnitude", "sentiment_label", "error"
    comments = run_named_sql("comments", data_dir)
    assert_same_rows(
        result, [dict(zip(columns, (c["id"], *predict(c["text"])))) for c in comments]
    )
    assert {row["error"] for row in result} == {None, "Empty text", "text too long"}


@parametrize_queries("sentiment_change_points")
def test_sentiment_change_points(result, data_dir):
    def split_into_periods(rows: list[dict]) -> list[list[dict]]:
        best_gain, best_split = 2, None
        for day in sorted({row["day"] for row in rows})[1:]:
            split = [r for r in rows if r["day"] < day], [
                r for r in rows if r["day"] >= day
            ]
            mean_before, mean_after = (
                fmean(r["sentiment_score"] for r in segment) for segment in split
            )
            gain = round(
                (mean_before - mean_after) ** 2
                * len(split[0])
                * len(split[1])
                / len(rows),
                6,
            )
            if gain > best_gain:
                best_gain, best_split = gain, split
        return (
            split_into_periods(best_split[0]) + split_into_periods(best_split[1])
            if best_split
            else [rows]
        )

    comments = run_named_sql("analysed", data_dir)
    rows_by_video = group_rows_by(
        (c for c in comments if c["day"] and c["sentiment_label"]), "video_id"
    )
    expected = [
        {
            "video_id": video_id,
            "first_day": min(row["day"] for row in period),
            "last_day": max(row["day"] for row in period),
            "scored": len(period),
            "mean_score": fmean(row["sentiment_score"] for row in period),
        }
        for video_id, rows in rows_by_video.items()
        for period in split_into_periods(rows)
    ]
    assert_same_rows(result, expected)


@parametrize_queries("replay_backlog")
def test_replay_backlog(result, data_dir):
    def select_key_columns(rows: list[dict]) -> list[dict]:
        return [
            {name: row[name] for name in ("record_offset", "timestamp", "id")}
            for row in rows
        ]

    assert_same_rows(
        select_key_columns(result),
        select_key_columns(run_named_sql("parse_comments", data_dir)),
    )
    batch_numbers = [
        row["batch_number"]
        for row in sorted(result, key=lambda row: row["record_offset"])
    ]
    assert batch_numbers == sorted(batch_numbers)
