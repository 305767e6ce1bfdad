"""Pure Python reference implementations used to verify the library's Spark results."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np

INVALID = object()
WHITESPACE = " \t\n\x0b\f\r"


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def json_object(text):
    value = parse_json(text)
    return value if isinstance(value, dict) else None


def as_integer(value, bits):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def get_content(review):
    value = review.get("content")
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_created_date(review):
    timeline = review.get("timeline")
    text = timeline.get("review_created_date") if isinstance(timeline, dict) else None
    pattern = r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)"
    match = re.fullmatch(pattern, str(text), re.ASCII)
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=UTC)
    except ValueError:
        return None


def extract_review_fields(review):
    review = review or {}
    return (
        get_content(review),
        as_integer(review.get("rating"), 32),
        parse_created_date(review),
    )


def is_clean(review):
    content, rating, created_at = extract_review_fields(review)
    return bool(content) and rating is not None and created_at is not None


def status_of(line):
    value = parse_json(line)
    return "malformed" if value is INVALID else "admitted" if value else "refused"


def tokens(text):
    parts = re.split(f"[{WHITESPACE}]", text.lower())
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def terms(text):
    return [token for token in tokens(text or "") if token]


def field_types(value, path=None):
    if isinstance(value, list):
        return set().union(*(field_types(item, path) for item in value))
    type_names = {dict: "object", str: "string", bool: "boolean", type(None): "null"}
    fields = set() if path is None else {(path, type_names.get(type(value), "number"))}
    for key, item in value.items() if isinstance(value, dict) else ():
        fields |= field_types(item, key if path is None else f"{path}.{key}")
    return fields


def parse_data_array(body):
    data = (json_object(body) or {}).get("data")
    return data if isinstance(data, list) else None


def get_valid_pages(responses, key):
    """Map each valid page number for ``key`` to the items from its latest non-empty response.

    ``responses`` contains rows of ``(fetch_id, key, page_no, fetched_at, body)``.
    """
    key_responses = sorted(
        (row for row in responses if row[1] == key), key=lambda row: row[0]
    )
    return {
        page: parse_data_array(body)
        for _, _, page, _, body in key_responses
        if page >= 1 and parse_data_array(body)
    }


def kept_pages(responses, key):
    valid_pages = get_valid_pages(responses, key)
    consecutive_pages = []
    while len(consecutive_pages) + 1 in valid_pages:
        consecutive_pages.append(valid_pages[len(consecutive_pages) + 1])
    return consecutive_pages


def find_pagination_stop(responses, key):
    page = len(kept_pages(responses, key)) + 1
    bodies = {row[0]: row[4] for row in responses if row[1:3] == (key, page)}
    has_empty_page = any(parse_data_array(body) == [] for body in bodies.values())
    return (
        page,
        "empty" if has_empty_page else "failed" if bodies else "missing",
        len(bodies),
    )


def depths_from(edges, seeds):
    children = defaultdict(set)
    for parent, child in edges:
        children[parent].add(child)
    depths = dict.fromkeys(seeds, 0)
    queue = list(seeds)
    for url in queue:
        for child in children[url] - depths.keys():
            depths[child] = depths[url] + 1
            queue.append(child)
    return depths


def roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (
        float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())
        if score_diffs.size
        else None
    )


def cosine_similarity(a, b):
    norm_product = math.hypot(*a) * math.hypot(*b)
    return sum(x * y for x, y in zip(a, b)) / norm_product if norm_product else 0.0


def ranking_loss(reviews, films):
    losses = [
        math.log(sum(math.exp(20 * cosine_similarity(review, film)) for film in films))
        - 20 * cosine_similarity(review, positive_film)
        for review, positive_film in zip(reviews, films)
    ]
    return sum(losses) / len(losses)


def is_vector(values):
    is_complete = values is not None and len(values) == 16 and None not in values
    return is_complete and all(map(math.isfinite, values)) and any(values)
