import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from cinelake.llm.arrays import to_string_array
from cinelake.llm.queries import PACKING_TOKENIZER, SHARD_TOKENIZER
from cinelake.llm.tokenizing import Encoder, resolve_tokenizer_path
from cinelake.llm.words import WordCache, Words
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_token_ids, words_of

TEXT_FRAGMENTS = [
    *" \n\t\r,.'!-7aZsé×Σİ日🎬\xa0\x85\u0301\u2003\u3000\x1f",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


def random_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)
    ]


def encode_texts(tokenizer_json, texts):
    ids, offsets = Encoder(tokenizer_json, end_id=2).encode(
        pa.array(texts, pa.string())
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, SHARD_TOKENIZER])
def test_token_ids_match_full_text_encoding(name):
    texts = EDGE_CASE_TEXTS + random_texts(5_000)
    assert encode_texts(
        Path(resolve_tokenizer_path(name)).read_text(), texts
    ) == reference_token_ids(name, texts)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path(SHARD_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two.\nthree"
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    assert encode_texts(json.dumps(config), [text]) == [[*expected, 2]]


def test_words_are_split_on_ascii_whitespace():
    texts = EDGE_CASE_TEXTS + random_texts(500)
    words = Words(pa.array(["skipped", *texts])[1:])
    decoded = np.split(
        np.array(words.vocabulary.to_pylist(), object)[words.codes], words.bounds[1:-1]
    )
    assert [part.tolist() for part in decoded] == list(map(words_of, texts))


def test_full_word_cache_recomputes_uncached_words_correctly():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, max_words=4)
    for words in (["a", "bb"], ["ccc", "a", "dddd", "eeeee"], ["eeeee", "bb"]):
        assert cache(to_string_array(pa.array(words))).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "ccc", "dddd", "eeeee", "eeeee"]
