import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm import recipe, tokenizer
from orderloom.llm.tokenizer import CachingEncoder

TEXT_FRAGMENTS = [*"    \n\t\r\u00a0\u0085\u2028\u3000'.,!-1éΣİß語😀\u0301\x00\x1f×t"]
TEXT_FRAGMENTS += ["'s", "'ll", "The", "word", "42", "$#", "<|endoftext|>"]


def read_tokenizer_definition(file):
    return Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")


def random_texts(seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(1500)
    ]


@pytest.mark.parametrize("file", [recipe.TRAINING_TOKENIZER, recipe.STORE_TOKENIZER])
def test_cached_word_encoding_matches_full_text_encoding(plain_ids, monkeypatch, file):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 200_000)
    encoder = CachingEncoder(read_tokenizer_definition(file))
    assert encoder.by_word
    for texts in ([], [""], [" ", ""], *map(random_texts, range(4))):
        encoded = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        assert encoded.to_lists().to_pylist() == [
            plain_ids(text, file) for text in texts
        ]


def test_falls_back_to_full_text_encoding_when_tokens_can_span_spaces():
    definition = json.loads(read_tokenizer_definition(recipe.TRAINING_TOKENIZER))
    definition["pre_tokenizer"]["use_regex"] = False
    encoder = CachingEncoder(json.dumps(definition))
    reference = Tokenizer.from_str(json.dumps(definition))
    reference.encode_special_tokens = True
    texts = random_texts(9)
    assert not encoder.by_word
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == [
        reference.encode(text).ids for text in texts
    ]
