"""Pure Python reference implementations of the corpus operators."""

import re
from collections import Counter
from functools import cache

import xxhash
from tokenizers import Tokenizer

from starsift.llm.tokens import resolve_tokenizer_path


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text, shingle_size=3):
    lowercase_words = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(
        max(len(lowercase_words) - shingle_size + 1, 1) if lowercase_words else 0
    )
    shingles = (
        " ".join(lowercase_words[start : start + shingle_size]).encode()
        for start in starts
    )
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(fingerprints, radius):
    """Map each fingerprint to its connected component, linking pairs within the Hamming radius."""
    groups = {value: {value} for value in fingerprints}
    for a in groups:
        for b in groups:
            if (a ^ b).bit_count() <= radius and groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def find_repeated_spans(texts, min_length):
    """Return the maximal repeated spans of each text and the bytes outside those spans."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        for data in encoded
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    results = []
    for data, text_windows in zip(encoded, windows):
        repeat_mask = bytearray(len(data))
        for start, window in enumerate(text_windows):
            if counts[window] > 1:
                repeat_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


@cache
def tokenizer(name):
    loaded = Tokenizer.from_file(resolve_tokenizer_path(name))
    loaded.encode_special_tokens = True
    return loaded


def encode(text, name="byte_bpe_50k.json"):
    return tokenizer(name).encode(text or "", add_special_tokens=False)
