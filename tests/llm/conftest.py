import os

import pytest
from tokenizers import Tokenizer

from drillframe.llm.encoding import TokenizerFile
from drillframe.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_file(spark):
    return TokenizerFile.read(spark, TOKENIZER)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that calls the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
