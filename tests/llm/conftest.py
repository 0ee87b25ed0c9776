import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from orderloom.llm import recipe
from orderloom.llm.tokenizer import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, recipe.TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets token ids directly from the tokenizers library."""
    tokenizer_cache = {}

    def encode(text: str | None, file: str = recipe.TRAINING_TOKENIZER) -> list[int]:
        if file not in tokenizer_cache:
            tokenizer_cache[file] = Tokenizer.from_file(
                str(Path(os.environ["TOKENIZER_DIR"], file))
            )
            tokenizer_cache[file].encode_special_tokens = True
        return tokenizer_cache[file].encode(text or "", add_special_tokens=False).ids

    return encode
