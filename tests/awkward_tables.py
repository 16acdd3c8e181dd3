"""Small input tables of mostly edge cases. All data, including corrupt records, is synthetic."""

import json
import math
from random import Random

from crowdtone.schemas import EMOTIONS
from tests.samples import (
    GAZETTEER,
    LEXICON,
    timestamp_at,
    make_page,
    make_record,
    make_thread,
    iso_timestamp_at,
)

_VIDEOS = ["hot", "hot", "hot", "Hot", "calm", ""]
_AUTHORS = [None, "", "ann", "Ann", "ann ", "bo", "é", "e\u0301"]
_LIKES = [None, 0, 0, 1, -5, 7, 2**31 - 1]
_SCORES = [None, -1.0, -0.61, -0.6, -0.25, -0.2, 0.0, 0.2, 0.21, 0.6, 0.75, 1.0]
_WORDS = [row["word"] for row in LEXICON + GAZETTEER] + [
    "not",
    "No",
    "isn't",
    "the",
    "LOVE",
    "AUDIO",
    "music",
    "musical",
    "editing_",
    "café",
    "42",
    "slang",
    "\x00",
    "\r",
    "\u2028",
    '"',
    "\\",
    ".",
    "!",
    "?!",
    ",",
    "\n",
    "😀",
]
_SPECIAL_TEXTS = [
    None,
    "",
    " \t\u00a0\u3000\x1f",
    "\u200b",
    "...",
    "not. good",
    "Ada is good. Ada is good.",
    "so " * 511 + "glad hate",
    "so. " * 600 + "hate Acme",
    "so " * 300 + "! " + "so " * 211 + "not sad",
]
_SPECIAL_TIMES = [
    None,
    "",
    "yesterday",
    "2024-02-30T00:00:00Z",
    "2024-01-10 00:00:00Z",
    "2024-01-10T00:00:00",
    "2024-01-10t00:00:00z",
    "2024-01-10T23:59:60Z",
    "2024-01-10T05:30:00+05:30",
    "2024-01-09T23:59:59.999999999Z",
    "1969-12-31T23:59:59.5Z",
    "2024-02-20T00:00:00Z",
    "2024-03-10T06:30:00Z",
    iso_timestamp_at(hours=48),
    iso_timestamp_at(hours=-48),
    iso_timestamp_at(hours=-48, seconds=-1),
    "0001-01-08T00:00:00Z",
    "1582-10-10T12:00:00Z",
    "9999-12-01T00:00:00-08:00",
]
_NAMES = [None, "", "Ada", "ada", "Acme", "Bo", "Cy", "Dee", "\uff21", "😀"]


def generate_edge_case_tables(seed: int = 0, size: int = 400) -> dict[str, list[dict]]:
    rng = Random(seed)
    ids = ["", "C1"] + [f"c{i}" for i in range(size)]
    deliveries = _make_deliveries(rng, ids)
    deliveries_with_id = [row for row in deliveries if row["id"] is not None]
    return {
        "lexicon": LEXICON,
        "gazetteer": GAZETTEER,
        "video_comments": deliveries,
        "text_analyses": _make_analyses(rng, deliveries_with_id),
        "emotion_predictions": _make_predictions(rng, ids),
        "analysis_payloads": _make_payloads(rng, ids),
        "topic_records": _make_records(rng, ids),
        "thread_pages": _make_pages(rng, ids),
        "seen_ids": [{"id": seen_id} for seen_id in rng.sample(ids, size // 4)],
        "relay_requests": _make_requests(rng, ids),
        "watch_urls": _make_watch_urls(),
        "timeline_marks": _make_marks(),
    }


def _make_comment(rng: Random, ids: list[str]) -> dict:
    video_id = rng.choice(_VIDEOS)
    random_text = " ".join(
        rng.choices([*_WORDS, f"{video_id}_fan"], k=rng.randrange(1, 14))
    )
    day_offset = rng.choice([-3, -1, 0, 1, 6, 8, 22])
    half_hour_timestamp = iso_timestamp_at(days=day_offset, hours=rng.randrange(24) / 2)
    return {
        "video_id": video_id,
        "type": rng.choice(["comment"] * 6 + ["Comment", None]),
        "id": rng.choice([None, "c0", "c0", "c0", *rng.choices(ids, k=8)]),
        "published_at": (
            rng.choice(_SPECIAL_TIMES) if rng.random() < 0.25 else half_hour_timestamp
        ),
        "author": rng.choice(_AUTHORS),
        "text": rng.choice(_SPECIAL_TEXTS) if rng.random() < 0.2 else random_text,
        "like_count": rng.choice(_LIKES),
    }


def _make_deliveries(rng: Random, ids: list[str]) -> list[dict]:
    delivery_ids = rng.sample(range(-50, 10 * len(ids)), 2 * len(ids))
    rows = [
        _make_comment(rng, ids)
        | {
            "delivery_id": delivery_id,
            "timestamp": timestamp_at(hours=rng.randrange(-90, 90)),
        }
        for delivery_id in delivery_ids
    ]
    return rows + rng.choices(rows, k=len(ids) // 4)


def _answer(rng: Random) -> dict:
    def make_entity(name: str | None) -> dict:
        return {
            "name": name,
            "type": rng.choice(["PERSON"] * 6 + ["OTHER", None]),
            "salience": rng.choice([None, 0.0, 0.25, 1.0]),
            "sentiment_score": rng.choice(_SCORES),
            "sentiment_magnitude": rng.choice([None, 0.0, 1.5]),
        }

    chain_index = rng.randrange(20)
    entity_lists = [
        None,
        [],
        [None, make_entity("Ada")],
        [make_entity(f"chain{chain_index}"), make_entity(f"chain{chain_index + 1}")],
        [make_entity(name) for name in rng.choices(_NAMES, k=rng.randrange(1, 5))],
        [make_entity(f"many{i}") for i in rng.sample(range(200), rng.choice([40, 90]))],
        [make_entity(f"many{i}") for i in rng.sample(range(200), 12)],
    ]
    return {
        "document_sentiment_score": rng.choice(_SCORES),
        "document_sentiment_magnitude": rng.choice([None, 0.0, 0.49, 0.5, 3.2, 1e6]),
        "entities": rng.choices(entity_lists, weights=[2, 2, 2, 20, 20, 0.8, 2])[0],
    }


def _make_analyses(rng: Random, deliveries: list[dict]) -> list[dict]:
    delays = [
        timestamp_at(**offset) - timestamp_at()
        for offset in ({}, {"hours": 1}, {"seconds": -1}, {"seconds": 0.25})
    ]
    delays.append(timestamp_at(hours=1, microseconds=1) - timestamp_at())
    return [
        _answer(rng)
        | {
            "analysis_id": analysis_id,
            "id": row["id"] if rng.random() < 0.95 else "unknown",
            "analyzed_at": row["timestamp"] + rng.choice(delays),
            "error": rng.choice([None, None, "quota", ""]),
        }
        for analysis_id, row in enumerate(rng.choices(deliveries, k=len(deliveries)))
    ]


def _make_predictions(rng: Random, ids: list[str]) -> list[dict]:
    def make_model_output() -> list | None:
        scores = {name: rng.randrange(5) / 4 for name in EMOTIONS} | {"grief": 0.1}
        valid_output = [
            {"label": name, "score": scores[name]} for name in rng.sample(EMOTIONS, 28)
        ]
        extra_entry = {
            "label": rng.choice(["joy", "Joy", "boredom", None]),
            "score": rng.choice([None, math.nan, -0.1, 1.1, 1.0, 0.3]),
        }
        corrupted_output = [
            valid_output[0] | {"score": extra_entry["score"]},
            *valid_output[1:],
        ]
        edge_cases = [
            None,
            [],
            [None],
            [extra_entry],
            valid_output[:5],
            [*valid_output, extra_entry],
            [extra_entry, *valid_output[1:]],
            corrupted_output,
        ]
        return rng.choice(edge_cases) if rng.random() < 0.5 else valid_output

    return [
        {
            "prediction_id": prediction_id,
            "id": rng.choice([*ids, "unknown"]),
            "predictions": make_model_output(),
        }
        for prediction_id in range(2 * len(ids))
    ]


def _make_payloads(rng: Random, ids: list[str]) -> list[dict]:
    responses = [json.dumps(_answer(rng)) for _ in range(40)]
    edge_cases = [
        None,
        "",
        "[]",
        "null",
        "{}",
        " {} ",
        "timeout",
        '{"error": null}',
        responses[0][:-1],
    ]
    edge_cases += [
        '{"error": "quota", "document_sentiment_score": 0.5}',
        '{"Error": "x"}',
        "{} trailing",
    ]
    return [
        {"payload_id": payload_id, "id": rng.choice(ids), "payload": payload}
        for payload_id, payload in enumerate(responses + edge_cases)
    ]


def _make_records(rng: Random, ids: list[str]) -> list[dict]:
    corrupt_values = [
        None,
        b"",
        b" ",
        b"null",
        b"42",
        b"[]",
        b'[{"id": "c1"}]',
        b'{"id": "c',
        b"\xff\xfe",
    ]
    field_overrides = [{}] * 6 + [
        {"like_count": bad_value} for bad_value in ("3", 1.5, 2.0, 2**31, True, [1])
    ]
    field_overrides += [
        {"text": 12},
        {"author": False},
        {"video_id": None},
        {"ID": "x", "re": {"id": 1}},
    ]
    id_pool = ids[: len(ids) // 4] + [f"new{i}" for i in range(len(ids) // 4)]
    values = corrupt_values + [b"{}"]
    values += [
        json.dumps(_make_comment(rng, id_pool) | rng.choice(field_overrides)).encode()
        for _ in ids
    ]
    offsets = rng.sample(range(5 * len(values)), len(values))
    return [
        make_record(offset, value)
        | {"timestamp": timestamp_at(hours=rng.randrange(-90, 90, 30))}
        for offset, value in zip(offsets, values)
    ]


def _make_pages(rng: Random, ids: list[str]) -> list[dict]:
    def make_html() -> str | None:
        text = _make_comment(rng, ids)["text"]
        templates = ["{}", "<b>{}</b>", "{} &amp;lt; &copy", "&lt;i&gt;{}", "<br>"]
        return text and rng.choice(templates).format(text)

    def make_item() -> dict | None:
        comment = _make_comment(rng, ids)
        replies = {
            rng.choice([None, "r1", "r2", "r3"]): make_html()
            for _ in range(rng.randrange(3))
        }
        fields = {
            "authorDisplayName": comment["author"],
            "publishedAt": comment["published_at"],
        }
        thread = make_thread(
            comment["id"],
            make_html(),
            replies,
            likeCount=comment["like_count"],
            **fields,
        )
        return rng.choice([thread] * 12 + [None, thread | {"snippet": None}])

    pages = [
        make_page(
            page_id,
            *(make_item() for _ in range(rng.randrange(20))),
            video=rng.choice(_VIDEOS),
        )
        for page_id in rng.sample(range(500), 40)
    ]
    return (
        pages
        + pages[:5]
        + [
            make_page(501, video="empty"),
            make_page(502, video="null") | {"items": None},
        ]
    )


def _make_requests(rng: Random, ids: list[str]) -> list[dict]:
    methods = [
        {"method": name}
        for name in ("POST", "POST", "POST", "post", "POST ", "GET", None)
    ]
    return [
        {
            "request_id": request_id,
            "http": rng.choice([*methods, None]),
            "host": "relay.example",
        }
        | (_make_comment(rng, ids) if request_id % 10 else {})
        for request_id in range(80)
    ]


def _make_watch_urls() -> list[dict]:
    suffixes = ["?v=hot", "?v=hot&v=calm", "?v=&v=c%61lm", "?v=a+b#c"]
    suffixes += ["?V=Hot", "#?v=Hot", "?x=1?v=Hot"]
    urls = [None, "", "not a url"] + [
        f"https://video.example/watch{suffix}" for suffix in suffixes
    ]
    return [
        {"watch_id": watch_id, "url": url, "added_at": timestamp_at()}
        for watch_id, url in enumerate(urls)
    ]


def _make_marks() -> list[dict]:
    marks = [
        (0, None),
        (0, None),
        (0, "hot"),
        (25, "calm"),
        (7, ""),
        (0, "absent"),
        (9000, None),
    ]
    return [
        {
            "mark_id": mark_id,
            "name": video_id,
            "marked_at": timestamp_at(hours=hours),
            "video_id": video_id,
        }
        for mark_id, (hours, video_id) in enumerate(marks)
    ]
